-- uses: ticks
WITH quotes AS (
    SELECT market_id, asset_id, event_ts AS quote_ts, first(price ORDER BY event_id, price) AS quote_price
    FROM ticks
    WHERE event_type = 'quote'
    GROUP BY ALL
)
SELECT event_id, trade.market_id, trade.asset_id, event_ts, price, size, quote_ts, quote_price,
       price - quote_price AS price_gap
FROM ticks AS trade
ASOF JOIN quotes ON trade.market_id = quotes.market_id AND trade.asset_id = quotes.asset_id AND event_ts >= quote_ts
WHERE event_type = 'trade' AND quote_ts >= event_ts - INTERVAL 60 SECONDS AND abs(price - quote_price) >= 15e-2
