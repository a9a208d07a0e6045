-- uses: captured_events, valid_events, stream_dedup_events
WITH new_events AS (
    SELECT * EXCLUDE (received_at) FROM valid_events EXCEPT SELECT * FROM stream_dedup_events
), parts AS (
    SELECT event_ts, 'stored' AS part FROM captured_events
    UNION ALL SELECT event_ts, 'offered' FROM valid_events
    UNION ALL SELECT event_ts, 'new' FROM new_events
)
SELECT event_ts::DATE AS event_date, count(*) FILTER (part = 'stored') AS rows_before,
       count(*) FILTER (part = 'offered') AS offered, count(*) FILTER (part = 'new') AS inserted,
       rows_before + inserted AS rows_after
FROM parts
GROUP BY event_date
