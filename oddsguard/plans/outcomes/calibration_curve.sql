-- uses: calibration_scores
SELECT least(floor(final_price * 10), 9)::INT AS band, count(*) AS n_tokens, sum(won)::BIGINT AS n_won,
       mean(final_price) AS mean_price, mean(won) AS win_rate, mean(brier_score) AS mean_brier
FROM calibration_scores
GROUP BY ALL
