-- uses: checked_records
SELECT payload AS raw_json, reject_reason, received_at AS rejected_at, record_id
FROM checked_records
WHERE reject_reason IS NOT NULL
