-- uses: trailing_ranges
SELECT asset_id, event_ts AS last_ts, n_ticks, 'price_range' AS rule, round(price_range * 1e4) / 1e4 AS score,
       printf('price moved %.3f in 60s', price_range) AS detail
FROM trailing_ranges
QUALIFY event_ts = max(event_ts) OVER (PARTITION BY asset_id) AND n_ticks >= 2 AND price_range >= 15e-2
