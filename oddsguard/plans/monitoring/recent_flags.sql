-- uses: stream_price_flags
SELECT (row_number() OVER (ORDER BY window_start DESC, asset_id, market_id))::INT AS place,
       asset_id, market_id, window_start, price_range, volume
FROM stream_price_flags
QUALIFY place <= 200
