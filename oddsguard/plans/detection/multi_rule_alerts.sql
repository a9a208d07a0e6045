-- uses: minute_bars, volume_anomalies, market_coherence
WITH minutes AS (
    SELECT market_id, minute, count(*) FILTER (price_range >= 15e-2) AS swing_assets,
           count(volume_z) AS volume_assets, max(price_range) AS max_price_range
    FROM minute_bars LEFT JOIN volume_anomalies USING (market_id, asset_id, minute)
    GROUP BY ALL
)
SELECT market_id, minute, (swing_assets > 0)::INT + (volume_assets > 0)::INT + (is_incoherent IS TRUE)::INT AS n_rules,
       swing_assets, volume_assets, is_incoherent IS TRUE AS is_incoherent, max_price_range, deviation
FROM minutes LEFT JOIN market_coherence USING (market_id, minute)
WHERE n_rules >= 2
