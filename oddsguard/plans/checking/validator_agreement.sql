-- uses: checked_records, validate_records, schema_violations
WITH verdicts AS (
    SELECT record_id, coalesce(reject_reason, 'accepted') AS stream_verdict, valid AS strict_valid,
           record_id NOT IN (SELECT record_id FROM schema_violations) AS schema_valid
    FROM checked_records JOIN validate_records USING (record_id)
)
SELECT stream_verdict, strict_valid, schema_valid, count(*) AS n_records, min(record_id) AS first_record_id
FROM verdicts
GROUP BY ALL
