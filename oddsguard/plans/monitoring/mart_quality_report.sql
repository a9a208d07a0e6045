-- uses: ticks, minute_bars, market_coherence, reconcile_stream_batch, calibration_scores
WITH results(model, column_name, check_name, n_rows, failures) AS (
    SELECT 'stage_events', 'event_id', 'not_null', count(*), count(*) - count(event_id) FROM ticks
    UNION ALL
    SELECT 'stage_events', 'price', 'not_null', count(*), count(*) - count(price) FROM ticks
    UNION ALL
    SELECT 'stage_events', 'price', 'accepted_range', count(*), count(*) FILTER (price NOT BETWEEN 0 AND 1) FROM ticks
    UNION ALL
    SELECT 'stage_events', 'event_type', 'accepted_values', count(*),
           count(*) FILTER (event_type NOT IN ('trade', 'quote', 'book'))
    FROM ticks
    UNION ALL
    SELECT 'minute_bars', 'last_price', 'not_null', count(*), count(*) - count(last_price) FROM minute_bars
    UNION ALL
    SELECT 'minute_bars', 'last_price', 'accepted_range', count(*), count(*) FILTER (last_price NOT BETWEEN 0 AND 1)
    FROM minute_bars
    UNION ALL
    SELECT 'market_coherence', 'is_incoherent', 'not_null', count(*), count(*) - count(is_incoherent)
    FROM market_coherence
    UNION ALL
    SELECT 'reconcile_stream_batch', 'reconciliation_status', 'accepted_values', count(*),
           count(*) FILTER (reconciliation_status NOT IN ('BOTH', 'STREAM_ONLY', 'BATCH_ONLY'))
    FROM reconcile_stream_batch
    UNION ALL
    SELECT 'calibration_scores', 'brier_score', 'accepted_range', count(*),
           count(*) FILTER (brier_score NOT BETWEEN 0 AND 1)
    FROM calibration_scores
)
SELECT *, failures = 0 AS passed FROM results
