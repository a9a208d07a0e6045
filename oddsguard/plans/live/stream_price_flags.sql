-- uses: timely_ticks as counted_ticks, sliding_window_stats
SELECT *, 'price_range' AS rule, window_start::DATE AS window_date FROM sliding_window_stats WHERE price_range >= 15e-2
