-- uses: ticks
SELECT market_id, asset_id, minute, count(*) AS ticks, max(price) - min(price) AS price_range,
       sum(traded) AS volume, first(price ORDER BY event_ts DESC, event_id, price) AS last_price
FROM ticks
GROUP BY ALL
