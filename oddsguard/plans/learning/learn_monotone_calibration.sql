-- uses: calibration_scores
WITH prices AS (
    SELECT final_price, count(*) AS n_tokens, sum(won)::BIGINT AS n_won FROM calibration_scores GROUP BY ALL
), runs AS (
    -- The win rate of every run of prices. The fit at a price is the best start's worst end around it.
    SELECT low.final_price AS first_price, high.final_price,
           sum(high.n_won) OVER run / sum(high.n_tokens) OVER run AS win_rate
    FROM prices AS low JOIN prices AS high ON low.final_price <= high.final_price
    WINDOW run AS (PARTITION BY low.final_price ORDER BY high.final_price)
), worst_ends AS (
    SELECT final_price, min(win_rate) OVER (PARTITION BY first_price ORDER BY final_price DESC) AS win_rate FROM runs
)
SELECT prices.*, max(win_rate) AS win_probability FROM prices JOIN worst_ends USING (final_price) GROUP BY ALL
