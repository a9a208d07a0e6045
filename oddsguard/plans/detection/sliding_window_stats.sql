-- uses: windowed_ticks as counted_ticks
SELECT asset_id, market_id, window_start, window_end, max(price) - min(price) AS price_range,
       sum(traded) AS volume, count(*) AS tick_count
FROM counted_ticks
GROUP BY ALL
