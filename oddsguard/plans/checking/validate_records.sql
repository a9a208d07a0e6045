-- uses: parsed_records
WITH found AS (
    SELECT record_id, object,
           ['missing required field: ' || name
            FOR name IN ['source', 'event_type', 'event_id', 'event_ts', 'market_id', 'asset_id', 'price']
            IF (object ->> name) IS NULL] AS missing,
           [fault FOR fault IN [
               if(regexp_full_match(source, '\s*'), 'source is blank', NULL),
               if(event_type NOT IN ('trade', 'quote', 'book'),
                  'event_type not in [''book'', ''quote'', ''trade'']', NULL),
               if(length(event_id) < 6, 'event_id too short', NULL),
               if(event_ts IS NULL OR json_type(object, '$.event_ts') <> 'VARCHAR',
                  'event_ts is not a valid ISO-8601 datetime', NULL),
               if(regexp_full_match(market_id, '\s*'), 'market_id is blank', NULL),
               if(regexp_full_match(asset_id, '\s*'), 'asset_id is blank', NULL),
               if(price IS NULL, 'price is not numeric', NULL),
               if(price NOT BETWEEN 0 AND 1, 'price outside [0, 1]', NULL),
               if(size IS NULL AND (object ->> '$.size') IS NOT NULL, 'size is not numeric', NULL),
               if(size < 0, 'size is negative', NULL),
               if(side NOT IN ('buy', 'sell'), 'side not in [''buy'', ''sell'']', NULL)
           ] IF fault IS NOT NULL] AS faults
    FROM parsed_records
), judged AS (
    SELECT record_id,
           CASE WHEN object IS NULL THEN ['record is not an object']
                WHEN len(missing) > 0 THEN missing ELSE faults END AS errors
    FROM found
)
SELECT record_id, len(errors) = 0 AS valid, len(errors)::INT AS n_errors,
       coalesce(array_to_string(errors, '; '), '') AS reason
FROM judged
