-- uses: current_totals
SELECT market_id, n_outcomes, 'coherence' AS rule, round((total - 1) * 1e4) / 1e4 AS score,
       printf('outcomes sum to %.3f (off by %+.3f)', total, total - 1) AS detail
FROM current_totals
WHERE abs(total - 1) > 3e-2
