-- uses: valid_events as feed, minute_bars, market_coherence, volume_anomalies, calibration_scores
-- uses: reconcile_stream_batch, ingest_summary, dead_letter_reasons, recent_flags
WITH figures(mart, n_rows, total) AS (
    SELECT 'minute_bars', count(*), sum(ticks)::DOUBLE FROM minute_bars
    UNION ALL SELECT 'market_coherence', count(*), sum(outcome_sum) FROM market_coherence
    UNION ALL SELECT 'volume_anomalies', count(*), sum(volume) FROM volume_anomalies
    UNION ALL SELECT 'calibration_scores', count(*), sum(brier_score) FROM calibration_scores
    UNION ALL SELECT 'reconcile_stream_batch', count(*), count(*) FILTER (in_stream AND in_batch)
              FROM reconcile_stream_batch
    UNION ALL SELECT 'ingest_summary', count(*), sum(valid_count) FROM ingest_summary
    UNION ALL SELECT 'dead_letter_reasons', count(*), sum(n) FROM dead_letter_reasons
    UNION ALL SELECT 'recent_flags', count(*), sum(price_range) FROM recent_flags
)
SELECT mart, n_rows, coalesce(total, 0) AS control_total FROM figures
