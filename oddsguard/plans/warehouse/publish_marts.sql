-- uses: valid_events as feed, ingest_summary, dead_letter_reasons, market_coherence, reconcile_stream_batch
SELECT 'ingest_summary' AS mart, 'exported' AS status, count(*) AS n_rows FROM ingest_summary
UNION ALL SELECT 'dead_letter_reasons', 'exported', count(*) FROM dead_letter_reasons
UNION ALL SELECT 'market_coherence', 'exported', count(*) FROM market_coherence
UNION ALL SELECT 'reconcile_stream_batch', 'exported', count(*) FROM reconcile_stream_batch
UNION ALL SELECT 'calibration_scores', 'skipped', NULL
