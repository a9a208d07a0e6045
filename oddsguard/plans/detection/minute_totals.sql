-- uses: minute_bars
SELECT market_id, minute, count(*) AS n_outcomes,
       list_reduce(list(last_price ORDER BY asset_id), lambda a, b: a + b) AS total
FROM minute_bars
GROUP BY ALL
HAVING n_outcomes >= 2
