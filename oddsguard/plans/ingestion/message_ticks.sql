-- uses: frame_messages
WITH messages AS (
    -- Bare numbers are quoted first, so that they keep their spelling.
    SELECT * REPLACE (regexp_replace(message, '"(price|size|timestamp)":(-?\d[^,}]*)', '"\1":"\2"', 'g')::JSON
                      AS message)
    FROM frame_messages
), changes AS (
    SELECT *, if(json_exists(message, '$.price_changes'),
                 message -> '$.price_changes[*]', message -> '$.changes[*]') AS list
    FROM messages
    WHERE message_type = 'price_change'
)
SELECT *, 'trade' AS event_type, 0 AS change_pos, message AS tick
FROM messages
WHERE message_type = 'last_trade_price'
UNION ALL
SELECT * EXCLUDE (list), 'quote', (generate_subscripts(list, 1) - 1)::INT, unnest(list)
FROM changes
UNION ALL
SELECT *, 'book', 0,
       json_object('asset_id', message -> '$.asset_id', 'outcome', message -> '$.outcome', 'price',
                   if(json_array_length(message, '$.bids') > 0,
                      message -> '$.bids[0].price', message -> '$.buys[0].price'))
FROM messages
WHERE message_type = 'book'
