-- uses: ticks, sliding_window_stats
WITH swings AS (
    SELECT *, coalesce(window_start > lag(window_end) OVER (PARTITION BY market_id, asset_id ORDER BY window_start),
                       true) AS opens
    FROM sliding_window_stats
    WHERE price_range >= 15e-2
), started AS (
    SELECT *, max(if(opens, window_start, NULL))
                  OVER (PARTITION BY market_id, asset_id ORDER BY window_start) AS incident_start
    FROM swings
), incidents AS (
    SELECT market_id, asset_id, incident_start, max(window_end) AS incident_end, count(*) AS n_windows
    FROM started
    GROUP BY ALL
)
SELECT incidents.*, count(*) AS n_ticks, first(price ORDER BY event_ts, event_id, price) AS first_price,
       min(price) AS low_price, max(price) AS high_price,
       first(price ORDER BY event_ts DESC, event_id, price) AS last_price
FROM incidents JOIN ticks USING (market_id, asset_id)
WHERE event_ts >= incident_start AND event_ts < incident_end
GROUP BY ALL
