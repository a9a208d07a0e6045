-- uses: ticks, minute_bars
WITH loads AS (
    SELECT *, greatest(4 - dense_rank() OVER (ORDER BY received_at::DATE DESC), 1)::INT AS load_number FROM ticks
)
SELECT minute_bars.*, max(load_number) AS last_load
FROM minute_bars JOIN loads USING (market_id, asset_id, minute)
GROUP BY ALL
