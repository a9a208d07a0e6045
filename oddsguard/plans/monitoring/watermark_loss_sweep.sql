-- uses: ticks
WITH arrivals AS (
    SELECT time_bucket(INTERVAL 30 SECONDS, event_ts) AS pane,
           max(event_ts) OVER (ORDER BY date_trunc('minute', received_at)
                               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS newest_before
    FROM ticks
), misses AS (
    SELECT delay_seconds, pane,
           (pane + to_seconds(30 + delay_seconds) <= newest_before)::INT
           + (pane + to_seconds(60 + delay_seconds) <= newest_before)::INT AS missed
    FROM unnest([0, 30, 120, 600, 3600]) AS delays(delay_seconds) LEFT JOIN arrivals ON true
)
SELECT delay_seconds, count(pane) AS n_events, count(*) FILTER (missed = 1) AS missed_one,
       count(*) FILTER (missed = 2) AS missed_both
FROM misses
GROUP BY ALL
