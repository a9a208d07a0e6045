-- uses: ticks, batch_flag_minutes, reconcile_stream_batch
SELECT DISTINCT asset_id, minute, reconciliation_status,
       CASE WHEN in_batch AND minute + INTERVAL 3 MINUTES > (SELECT max(event_ts) FROM ticks) THEN 'window_open'
            WHEN in_batch THEN 'late_data'
            WHEN EXISTS (SELECT 1 FROM batch_flag_minutes
                         WHERE asset_id = flag.asset_id AND minute = flag.minute + INTERVAL 1 MINUTE) THEN 'next_minute'
            ELSE 'across_boundary'
       END AS cause,
       (SELECT count(*) FROM ticks
        WHERE asset_id = flag.asset_id AND minute = flag.minute
          AND received_at >= minute + INTERVAL 3 MINUTES) AS late_events
FROM reconcile_stream_batch AS flag
WHERE reconciliation_status <> 'BOTH'
