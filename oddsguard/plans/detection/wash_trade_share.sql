-- uses: ticks, volume_anomalies
WITH trades AS (
    SELECT *, isfinite(size) AND EXISTS (
               SELECT 1
               FROM ticks AS other
               WHERE other.event_type = 'trade'
                 AND other.market_id = trade.market_id AND other.asset_id = trade.asset_id
                 AND other.price = trade.price AND other.size = trade.size
                 AND other.side = CASE trade.side WHEN 'buy' THEN 'sell' WHEN 'sell' THEN 'buy' END
                 AND abs(epoch_us(other.event_ts) - epoch_us(trade.event_ts)) <= 10000000
           ) AS mirrored
    FROM ticks AS trade
    WHERE event_type = 'trade'
)
SELECT market_id, asset_id, minute, volume, count(*) AS n_trades, count(*) FILTER (mirrored) AS n_mirrored,
       sum(if(mirrored, size, 0)) AS mirrored_volume, mirrored_volume / volume AS mirrored_share
FROM volume_anomalies JOIN trades USING (market_id, asset_id, minute)
GROUP BY market_id, asset_id, minute, volume
