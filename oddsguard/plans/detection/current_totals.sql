-- uses: ticks
WITH latest AS (
    SELECT market_id, asset_id, max(event_ts) AS event_ts, first(price ORDER BY event_ts DESC, event_id, price) AS price
    FROM ticks
    GROUP BY ALL
)
SELECT market_id, count(*) AS n_outcomes, max(event_ts) AS last_event_ts,
       list_reduce(list(price ORDER BY asset_id), lambda a, b: a + b) AS total
FROM latest
GROUP BY ALL
HAVING n_outcomes >= 2
