-- uses: ticks
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 30 SECONDS, event_ts) - to_seconds(unnest([0, 30])) AS window_start FROM ticks
)
SELECT *, window_start + INTERVAL 60 SECONDS AS window_end FROM placed
