WITH events AS (
    SELECT coalesce(source, 'unknown') AS source, make_timestamp(epoch_us(event_ts)) AS event_time,
           date_trunc('minute', make_timestamp(epoch_us(received_at))) AS trigger,
           epoch_us(event_ts) - epoch_us(received_at) AS lead_micros, lead_micros > 120000000 AS is_future
    FROM (FROM market_events UNION ALL BY NAME FROM standby_events)
), judged AS (
    SELECT *, time_bucket(INTERVAL 30 SECONDS, event_time) + INTERVAL 3 MINUTES AS deadline,
           coalesce(max(event_time) OVER earlier >= deadline, false) AS is_dropped,
           coalesce(max(if(is_future, NULL, event_time)) OVER earlier >= deadline, false) AS is_dropped_anyway
    FROM events
    WINDOW earlier AS (ORDER BY trigger RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
)
SELECT source, trigger::DATE AS received_date, count(*) AS n_events, count(*) FILTER (is_future) AS n_future,
       max(lead_micros / 1e6) FILTER (is_future) AS max_lead_seconds,
       count(*) FILTER (NOT is_future AND is_dropped AND NOT is_dropped_anyway) AS n_lost
FROM judged
GROUP BY ALL
