-- uses: ticks, merge_resolutions
WITH horizons AS (SELECT unnest([0, 1, 6, 24, 72]) AS horizon_hours), prices AS (
    SELECT horizon_hours, asset_id, won, first(price ORDER BY event_ts DESC, event_id, price) AS price
    FROM merge_resolutions JOIN ticks USING (asset_id)
    JOIN horizons ON event_ts <= first_closed_at - to_hours(horizon_hours)
    GROUP BY ALL
)
SELECT horizon_hours, count(price) AS n_tokens, mean((price - won) * (price - won)) AS mean_brier
FROM horizons LEFT JOIN prices USING (horizon_hours)
GROUP BY ALL
