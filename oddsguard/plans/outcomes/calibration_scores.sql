-- uses: refresh_resolutions, final_prices
SELECT *, round((final_price - won) * (final_price - won) * 1e4) / 1e4 AS brier_score
FROM refresh_resolutions JOIN final_prices USING (asset_id)
