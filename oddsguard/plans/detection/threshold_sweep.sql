-- uses: scored_bars, minute_totals
SELECT 'price_range' AS rule, threshold, count(market_id) AS n_flags, count(DISTINCT market_id) AS n_markets
FROM unnest([0.05, 0.1, 0.15, 0.2, 0.3]::DOUBLE[]) AS trials(threshold)
LEFT JOIN scored_bars ON price_range >= threshold
GROUP BY threshold
UNION ALL
SELECT 'coherence', threshold, count(market_id), count(DISTINCT market_id)
FROM unnest([0.01, 0.02, 0.03, 0.05, 0.1]::DOUBLE[]) AS trials(threshold)
LEFT JOIN minute_totals ON abs(total - 1) > threshold
GROUP BY threshold
UNION ALL
SELECT 'volume_zscore', threshold, count(market_id), count(DISTINCT market_id)
FROM unnest([2, 3, 4, 5, 6]::DOUBLE[]) AS trials(threshold)
LEFT JOIN scored_bars ON z >= threshold - 1e-9
GROUP BY threshold
