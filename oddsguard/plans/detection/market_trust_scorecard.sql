-- uses: ticks, minute_bars, volume_anomalies, market_coherence, calibration_scores
SELECT market_id, count(*) AS n_events, count(*) FILTER (received_at > event_ts + INTERVAL 2 MINUTES) AS late_events,
       (SELECT count(*) FROM minute_bars WHERE market_id = tick.market_id) AS n_bars,
       (SELECT count(*) FROM minute_bars WHERE market_id = tick.market_id AND price_range >= 15e-2) AS swing_bars,
       (SELECT count(*) FROM volume_anomalies WHERE market_id = tick.market_id) AS volume_flags,
       (SELECT count(*) FROM market_coherence WHERE market_id = tick.market_id) AS tested_minutes,
       (SELECT count(*) FROM market_coherence WHERE market_id = tick.market_id AND is_incoherent) AS incoherent_minutes,
       (SELECT mean(brier_score) FROM calibration_scores WHERE market_id = tick.market_id) AS mean_brier
FROM ticks AS tick
GROUP BY market_id
