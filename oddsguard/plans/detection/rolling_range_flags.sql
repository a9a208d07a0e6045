-- uses: trailing_ranges
SELECT asset_id, event_ts, n_ticks, 'price_range' AS rule, round(price_range * 1e4) / 1e4 AS score
FROM trailing_ranges
WHERE n_ticks >= 2 AND price_range >= 15e-2
