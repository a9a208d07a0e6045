-- uses: stream_price_flags
SELECT asset_id, time_bucket(INTERVAL 1 MINUTE, window_start) AS minute FROM stream_price_flags GROUP BY ALL
