-- uses: calibration_scores
SELECT (row_number() OVER (ORDER BY brier_score DESC, asset_id))::INT AS place,
       market_id, asset_id, outcome, final_price, won, brier_score
FROM calibration_scores
QUALIFY place <= 50
