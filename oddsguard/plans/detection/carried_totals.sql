-- uses: minute_bars
WITH standing AS (
    SELECT market_id, tested.minute, bar.asset_id, arg_max(bar.last_price, bar.minute) AS price,
           max(bar.minute) = tested.minute AS is_ticking
    FROM (SELECT DISTINCT market_id, minute FROM minute_bars) AS tested JOIN minute_bars AS bar USING (market_id)
    WHERE bar.minute <= tested.minute
    GROUP BY market_id, tested.minute, bar.asset_id
)
SELECT market_id, minute, count(*) AS n_outcomes, count(*) FILTER (is_ticking) AS n_ticking,
       list_reduce(list(price ORDER BY asset_id), lambda a, b: a + b) AS total
FROM standing
GROUP BY ALL
HAVING n_outcomes >= 2
