-- uses: captured_events, checked_records, rejected_records
WITH zones AS (
    SELECT 'valid' AS zone, event_ts::DATE AS zone_date, count(*) AS rows_before FROM captured_events GROUP BY ALL
    UNION ALL
    SELECT 'dlq', rejected_at::DATE, count(*) FROM rejected_records GROUP BY ALL
), arrivals AS (
    SELECT received_at FROM captured_events UNION ALL SELECT received_at FROM checked_records
), verdicts AS (
    SELECT *, zone_date >= (SELECT max(received_at)::DATE - 5 FROM arrivals) AS is_kept FROM zones
)
SELECT *, if(is_kept, rows_before, 0) AS rows_after FROM verdicts
