-- uses: parsed_records
SELECT *, false AS is_lenient FROM parsed_records
UNION ALL
SELECT * REPLACE (
           lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS event_type,
           if(isfinite(try_cast(object ->> '$.price' AS DOUBLE)),
              try_cast(object ->> '$.price' AS DOUBLE), NULL) AS price,
           if(isfinite(try_cast(object ->> '$.size' AS DOUBLE)),
              try_cast(object ->> '$.size' AS DOUBLE), NULL) AS size
       ), true
FROM parsed_records
