-- uses: checked_records
SELECT date_trunc('hour', received_at) AS hour_start, count(*) - count(reject_reason) AS valid_count,
       count(reject_reason) AS dlq_count, dlq_count / count(*) AS reject_rate,
       if(reject_rate < 2e-2, 'good', 'warn') AS grade
FROM checked_records
GROUP BY hour_start
