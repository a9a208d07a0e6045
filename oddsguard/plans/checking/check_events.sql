-- uses: checked_records
SELECT * EXCLUDE (received_at, payload, object) FROM checked_records
