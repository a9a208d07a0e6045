-- uses: closed_buckets as buckets, rolling_volume_flags
SELECT asset_id, minute, volume, n_history, z, 'volume_zscore' AS rule FROM rolling_volume_flags
