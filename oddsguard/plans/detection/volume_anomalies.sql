-- uses: scored_bars
SELECT market_id, asset_id, minute, volume, round(z * 1e2) / 1e2 AS volume_z, 'volume_zscore' AS rule
FROM scored_bars
WHERE z >= 3 - 1e-9
