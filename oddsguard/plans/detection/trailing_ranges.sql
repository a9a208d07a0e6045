-- uses: ticks
SELECT asset_id, moment.event_ts, count(*) AS n_ticks, max(price) - min(price) AS price_range
FROM (SELECT DISTINCT asset_id, event_ts FROM ticks) AS moment JOIN ticks USING (asset_id)
WHERE ticks.event_ts BETWEEN moment.event_ts - INTERVAL 60 SECONDS AND moment.event_ts
GROUP BY ALL
