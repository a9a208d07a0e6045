-- uses: parsed_records as readings
SELECT *,
       CASE WHEN coalesce(length(event_id), 0) < 6 THEN 'bad event_id'
            WHEN event_type NOT IN ('trade', 'quote', 'book') THEN 'bad event_type'
            WHEN event_ts IS NULL THEN 'unparseable event_ts'
            WHEN coalesce(trim(market_id, ' '), '') = '' THEN 'blank market_id'
            WHEN coalesce(trim(asset_id, ' '), '') = '' THEN 'blank asset_id'
            WHEN coalesce(price, -1) NOT BETWEEN 0 AND 1 THEN 'price outside [0,1]'
            WHEN size < 0 THEN 'negative size'
       END AS reject_reason
FROM readings
