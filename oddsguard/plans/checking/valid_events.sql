-- uses: checked_records
SELECT source, event_type, event_id, event_ts, market_id, asset_id, outcome, price, size, side, received_at
FROM checked_records
WHERE reject_reason IS NULL
