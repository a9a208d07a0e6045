-- uses: parsed_records
WITH tests AS (
    SELECT received_at::DATE AS received_date,
           unnest(['event_id', 'price', 'price', 'event_type']) AS column_name,
           unnest(['not_null', 'not_null', 'accepted_range', 'accepted_values']) AS check_name,
           unnest([event_id IS NULL, price IS NULL, price NOT BETWEEN 0 AND 1,
                   event_type NOT IN ('trade', 'quote', 'book')]) AS fails
    FROM parsed_records
)
SELECT received_date, column_name, check_name, count(*) AS n_rows, count(*) FILTER (fails) AS failures,
       failures = 0 AS passed
FROM tests
GROUP BY received_date, column_name, check_name
