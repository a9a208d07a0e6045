-- uses: ticks
SELECT event_id, count(*) AS n_rows,
       count(DISTINCT (source, event_type, event_ts, market_id, asset_id, outcome, price, size, side)) AS n_variants,
       CASE n_variants WHEN 1 THEN 'replay' WHEN n_rows THEN 'collision' ELSE 'mixed' END AS kind,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM ticks
GROUP BY event_id
HAVING n_rows >= 2
