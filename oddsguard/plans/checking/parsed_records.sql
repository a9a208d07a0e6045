-- uses: topic_objects
WITH stamped AS (SELECT *, object ->> '$.event_ts' AS stamp FROM topic_objects)
SELECT record_id, received_at, payload, object,
       object ->> '$.source' AS source,
       object ->> '$.event_type' AS event_type,
       object ->> '$.event_id' AS event_id,
       CASE WHEN json_type(object, '$.event_ts') IN ('BIGINT', 'UBIGINT')
                THEN if(stamp::HUGEINT BETWEEN -62135596800 AND 253402300799,
                        make_timestamp(stamp::BIGINT * 1000000), NULL)
            WHEN regexp_matches(stamp, '^\d{4}-\d\d-\d\d[T ]\d\d:.*(Z|[+-]\d\d:?\d\d)$')
                THEN make_timestamp(epoch_us(try_cast(stamp AS TIMESTAMPTZ)))
            WHEN regexp_matches(stamp, '^\d{4}-\d\d-\d\d($|[T ]\d\d:)') THEN try_cast(stamp AS TIMESTAMP)
       END AS event_ts,
       object ->> '$.market_id' AS market_id,
       object ->> '$.asset_id' AS asset_id,
       object ->> '$.outcome' AS outcome,
       if(json_type(object, '$.price') = 'VARCHAR', NULL, try_cast(object ->> '$.price' AS DOUBLE)) AS price,
       if(json_type(object, '$.size') = 'VARCHAR', NULL, try_cast(object ->> '$.size' AS DOUBLE)) AS size,
       object ->> '$.side' AS side
FROM stamped
