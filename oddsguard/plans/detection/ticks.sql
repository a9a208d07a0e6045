-- uses: captured_events as feed
SELECT *, date_trunc('minute', event_ts) AS minute,
       CASE WHEN event_type IS DISTINCT FROM 'trade' THEN 0 WHEN isfinite(size) THEN size END AS traded
FROM feed
