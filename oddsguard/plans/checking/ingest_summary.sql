-- uses: checked_records
SELECT count(*) - count(reject_reason) AS valid_count, count(reject_reason) AS dlq_count,
       if(count(*) = 0, 0, round(dlq_count * 1e4 / count(*)) / 1e4) AS reject_rate
FROM checked_records
