-- uses: captured_events
SELECT DISTINCT source, event_type, event_id, event_ts, market_id, asset_id, outcome, price, size, side
FROM captured_events
