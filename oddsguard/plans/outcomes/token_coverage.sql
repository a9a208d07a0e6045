-- uses: ticks, listed_tokens
WITH seen AS (SELECT asset_id, count(*) AS n, max(event_ts) AS last_event_ts FROM ticks GROUP BY ALL),
     listed AS (SELECT asset_id, bool_or(closed IS TRUE) AS resolved FROM listed_tokens GROUP BY ALL)
SELECT asset_id,
       CASE WHEN n IS NULL THEN 'listed_only' WHEN resolved IS NULL THEN 'events_only' ELSE 'both' END AS coverage,
       resolved IS TRUE AS is_resolved, coalesce(n, 0) AS n_events, last_event_ts
FROM seen FULL JOIN listed USING (asset_id)
