-- uses: ticks
SELECT market_id, max(event_ts) AS last_event_ts,
       date_diff('second', max(event_ts), (SELECT max(received_at) FROM ticks)) AS age_seconds,
       date_diff('second', max(event_ts), (SELECT max(received_at) FROM ticks)) > 1800 AS is_stale
FROM ticks
GROUP BY market_id
