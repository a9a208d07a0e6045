-- uses: both_readings as readings, checked_records
SELECT record_id, strict.reject_reason AS old_reason, lenient.reject_reason AS new_reason,
       lenient.reject_reason IS NULL AS recovered, lenient.event_id, lenient.event_type, lenient.price, lenient.size
FROM checked_records AS strict JOIN checked_records AS lenient USING (record_id)
WHERE NOT strict.is_lenient AND lenient.is_lenient AND strict.reject_reason IS NOT NULL
