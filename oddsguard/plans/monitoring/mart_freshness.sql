WITH uploads AS (
    SELECT object_key, make_timestamp(epoch_us(last_modified)) AS uploaded_at,
           (SELECT make_timestamp(epoch_us(max(received_at))) FROM event_topic) AS as_of
    FROM mart_uploads
), waits AS (
    SELECT *, date_diff('second', lag(uploaded_at) OVER in_order, uploaded_at) AS waited
    FROM uploads
    WINDOW in_order AS (PARTITION BY object_key ORDER BY uploaded_at)
)
SELECT object_key, max(uploaded_at) AS last_modified, date_diff('second', last_modified, as_of) AS age_seconds,
       age_seconds > 1800 AS is_stale, count(*) FILTER (waited > 1800) AS earlier_lapses
FROM waits
GROUP BY object_key, as_of
