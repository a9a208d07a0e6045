-- uses: minute_bars
SELECT asset_id, minute FROM minute_bars WHERE price_range >= 15e-2
