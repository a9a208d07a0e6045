-- uses: normalize_feed, frame_messages
WITH events AS (
    SELECT *, date_trunc('minute', event_ts) AS minute,
           row_number() OVER in_order AS place, count(*) FILTER (event_type = 'book') OVER in_order AS snapshot
    FROM normalize_feed JOIN frame_messages USING (frame_id, message_pos)
    WHERE event_ts IS NOT NULL AND asset_id <> ''
      AND (event_type = 'book' OR event_type = 'quote' AND side IN ('buy', 'sell') AND price NOT NULL AND size >= 0)
    WINDOW in_order AS (PARTITION BY asset_id ORDER BY event_ts, received_at, frame_id, message_pos, change_pos)
), sides AS (
    SELECT asset_id, snapshot, place, unnest(['buy', 'sell']) AS side,
           unnest([if(json_array_length(message, '$.bids') > 0, message -> '$.bids[*]', message -> '$.buys[*]'),
                   if(json_array_length(message, '$.asks') > 0, message -> '$.asks[*]', message -> '$.sells[*]')
           ]) AS list
    FROM events
    WHERE event_type = 'book'
), settings AS (
    SELECT asset_id, snapshot, place, generate_subscripts(list, 1) AS position, side,
           try_cast(unnest(list) ->> '$.price' AS DOUBLE) AS price,
           try_cast(unnest(list) ->> '$.size' AS DOUBLE) AS size
    FROM sides
    UNION ALL
    SELECT asset_id, snapshot, place, 0, side, price, size FROM events WHERE event_type = 'quote'
), minutes AS (
    SELECT asset_id, minute, max(snapshot) AS snapshot, max(place) AS last_place
    FROM events
    WHERE snapshot > 0
    GROUP BY ALL
), levels AS (
    SELECT asset_id, minute, side, price, last(size ORDER BY place, position) AS standing
    FROM minutes JOIN settings USING (asset_id, snapshot)
    WHERE place <= last_place AND isfinite(price) AND isfinite(size) AND size >= 0
    GROUP BY ALL
    HAVING standing > 0
)
SELECT asset_id, minute, max(price) FILTER (side = 'buy') AS best_bid, min(price) FILTER (side = 'sell') AS best_ask,
       coalesce(sum(standing) FILTER (side = 'buy'), 0) AS bid_depth,
       coalesce(sum(standing) FILTER (side = 'sell'), 0) AS ask_depth
FROM minutes LEFT JOIN levels USING (asset_id, minute)
GROUP BY ALL
