-- uses: rejected_records
SELECT reject_reason, count(*) AS n, (row_number() OVER (ORDER BY count(*) DESC, reject_reason))::INT AS place
FROM rejected_records
GROUP BY reject_reason
