-- uses: ticks, merge_resolutions
SELECT event_id, ticks.market_id, asset_id, event_ts, price, size, first_closed_at AS closed_at, won
FROM ticks JOIN merge_resolutions USING (asset_id)
WHERE event_type = 'trade' AND event_ts > first_closed_at
