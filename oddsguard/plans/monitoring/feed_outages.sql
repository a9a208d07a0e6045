-- uses: ticks
SELECT source, lag(received_at) OVER (PARTITION BY source ORDER BY received_at) AS gap_start, received_at AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM ticks
WHERE source IS NOT NULL
QUALIFY gap_seconds > 300
