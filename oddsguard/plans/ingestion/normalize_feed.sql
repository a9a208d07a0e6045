-- uses: message_ticks
WITH raw AS (
    SELECT *, message ->> '$.timestamp' AS stamp, tick ->> '$.asset_id' AS asset,
           tick ->> '$.price' AS price_text, tick ->> '$.size' AS size_text
    FROM message_ticks
)
SELECT frame_id, message_pos, change_pos, 'venue' AS source, event_type,
       left(sha1(concat_ws('|', coalesce(asset, 'None'), coalesce(stamp, 'None'),
                           if(event_type = 'book', 'book', coalesce(price_text, 'None')),
                           if(event_type = 'trade', coalesce(size_text, 'None'), NULL))), 16) AS event_id,
       CASE WHEN coalesce(stamp, '') = '' THEN received_at
            WHEN regexp_full_match(stamp, '[+-]?\d+')
                THEN if(try_cast(stamp AS BIGINT) BETWEEN -62135596800000 AND 253402300799999,
                        epoch_ms(stamp::BIGINT), NULL)
            WHEN regexp_matches(stamp, '^\d{4}-\d\d-\d\d[T ]\d\d:.*(Z|[+-]\d\d:?\d\d)$')
                THEN make_timestamp(epoch_us(try_cast(stamp AS TIMESTAMPTZ)))
            WHEN regexp_matches(stamp, '^\d{4}-\d\d-\d\d[T ]\d\d:') THEN try_cast(stamp AS TIMESTAMP)
       END AS event_ts,
       coalesce(nullif(message ->> '$.market', ''), message ->> '$.condition_id') AS market_id,
       asset AS asset_id,
       tick ->> '$.outcome' AS outcome,
       if(isfinite(try_cast(price_text AS DOUBLE)), try_cast(price_text AS DOUBLE), NULL) AS price,
       if(isfinite(try_cast(size_text AS DOUBLE)), try_cast(size_text AS DOUBLE), NULL) AS size,
       nullif(lower(tick ->> '$.side'), '') AS side
FROM raw
