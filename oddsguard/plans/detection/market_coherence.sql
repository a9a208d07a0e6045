-- uses: minute_totals as totals
SELECT * EXCLUDE (total), round(total * 1e4) / 1e4 AS outcome_sum, round((total - 1) * 1e4) / 1e4 + 0e0 AS deviation,
       abs(total - 1) > 3e-2 AS is_incoherent
FROM totals
