-- uses: frame_messages, normalize_books
WITH levels AS (
    SELECT frame_id, message_pos,
           if(json_array_length(message, '$.bids') > 0,
              message ->> '$.bids[*].price', message ->> '$.buys[*].price') AS bids,
           if(json_array_length(message, '$.asks') > 0,
              message ->> '$.asks[*].price', message ->> '$.sells[*].price') AS asks
    FROM frame_messages
), prices AS (
    SELECT frame_id, message_pos,
           [p FOR p IN try_cast(bids AS DOUBLE[]) IF isfinite(p)] AS bids,
           [p FOR p IN try_cast(asks AS DOUBLE[]) IF isfinite(p)] AS asks
    FROM levels
)
SELECT frame_id, message_pos, asset_id, len(bids)::INT AS n_bids, len(asks)::INT AS n_asks, price AS first_bid,
       list_max(bids) AS best_bid, list_min(asks) AS best_ask,
       first_bid = best_bid AS first_is_best, best_bid > best_ask AS is_crossed
FROM normalize_books JOIN prices USING (frame_id, message_pos)
