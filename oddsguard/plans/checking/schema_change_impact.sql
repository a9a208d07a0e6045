-- uses: parsed_records, schema_violations
WITH verdicts AS (
    SELECT if(json_type(object, '$.source') = 'VARCHAR', source, 'unknown') AS producer,
           record_id NOT IN (SELECT record_id FROM schema_violations) AS passes_current,
           record_id NOT IN (SELECT record_id FROM schema_violations WHERE keyword <> 'additionalProperties')
           AND list_contains(json_keys(object), 'size') AND length(event_id) >= 16 AS passes_proposed
    FROM parsed_records
)
SELECT producer, count(*) AS n_records,
       count(*) FILTER (passes_current AND passes_proposed) AS pass_both,
       count(*) FILTER (passes_current AND NOT passes_proposed) AS newly_failing,
       count(*) FILTER (NOT passes_current AND passes_proposed) AS newly_passing,
       count(*) FILTER (NOT passes_current AND NOT passes_proposed) AS fail_both
FROM verdicts
GROUP BY ALL
