-- uses: valid_events as feed, rejected_records, stream_price_flags
SELECT 'valid' AS zone, event_ts::DATE AS zone_date, coalesce(event_type, 'none') AS label,
       count(*) AS n_rows, sum(price) AS total
FROM feed
GROUP BY ALL
UNION ALL
SELECT 'dlq', rejected_at::DATE, reject_reason, count(*), NULL FROM rejected_records GROUP BY ALL
UNION ALL
SELECT 'flagged', window_date, rule, count(*), sum(price_range) FROM stream_price_flags GROUP BY ALL
