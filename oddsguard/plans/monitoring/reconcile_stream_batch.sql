-- uses: stream_flag_minutes, batch_flag_minutes
SELECT *, true AS in_stream, true AS in_batch, 'BOTH' AS reconciliation_status
FROM batch_flag_minutes SEMI JOIN stream_flag_minutes USING (asset_id, minute)
UNION ALL
SELECT *, true, false, 'STREAM_ONLY' FROM stream_flag_minutes ANTI JOIN batch_flag_minutes USING (asset_id, minute)
UNION ALL
SELECT *, false, true, 'BATCH_ONLY' FROM batch_flag_minutes ANTI JOIN stream_flag_minutes USING (asset_id, minute)
