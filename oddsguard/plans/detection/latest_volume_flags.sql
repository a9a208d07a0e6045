-- uses: rolling_volume_flags
SELECT asset_id, minute, volume, 'volume_zscore' AS rule, round(z * 1e2) / 1e2 AS score,
       printf('volume %.0f is %.1fσ above mean %.0f', volume, z, mu) AS detail
FROM rolling_volume_flags
SEMI JOIN (SELECT asset_id, max(minute) AS minute FROM buckets GROUP BY ALL) USING (asset_id, minute)
