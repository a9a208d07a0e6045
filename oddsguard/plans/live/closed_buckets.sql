-- uses: ticks
SELECT asset_id, minute, sum(traded) AS volume
FROM ticks
WHERE received_at < minute + INTERVAL 3 MINUTES AND minute + INTERVAL 3 MINUTES <= (SELECT max(event_ts) FROM ticks)
GROUP BY ALL
HAVING volume IS NOT NULL
