-- uses: ticks, windowed_ticks
SELECT *
FROM windowed_ticks
WHERE received_at < window_end + INTERVAL 2 MINUTES
  AND window_end + INTERVAL 2 MINUTES <= (SELECT max(event_ts) FROM ticks)
