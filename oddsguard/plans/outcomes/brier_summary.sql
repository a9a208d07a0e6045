-- uses: calibration_scores
SELECT round(sum(round(brier_score * 1e4)) / count(*)) / 1e4 AS mean_brier, count(*) AS n FROM calibration_scores
