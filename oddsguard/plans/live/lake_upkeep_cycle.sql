-- uses: valid_events as feed, checked_records, rejected_records, stream_price_flags
WITH upkeep AS (SELECT max(received_at)::DATE AS as_of FROM checked_records)
SELECT 'valid' AS zone, event_ts::DATE AS zone_date, count(*) AS n_rows, sum(price) AS total
FROM feed, upkeep
WHERE zone_date >= as_of - 5 OR received_at >= as_of
GROUP BY ALL
UNION ALL
SELECT 'dlq', rejected_at::DATE, count(*), NULL
FROM rejected_records, upkeep
WHERE rejected_at >= as_of - 5
GROUP BY ALL
UNION ALL
SELECT 'flagged', window_date, count(*), sum(price_range) FROM stream_price_flags GROUP BY ALL
