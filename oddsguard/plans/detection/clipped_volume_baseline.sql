-- uses: minute_bars
WITH RECURSIVE clipping AS (
    SELECT asset_id, count(*) AS n_bars, 0 AS rounds, list(volume) AS volumes
    FROM minute_bars
    WHERE volume > 0
    GROUP BY asset_id
    HAVING n_bars >= 6
    UNION ALL
    SELECT asset_id, n_bars, rounds + 1, [v FOR v IN volumes IF (v - mu) / sigma < 3 - 1e-9] AS kept
    FROM (SELECT *, list_avg(volumes) AS mu, list_stddev_pop(volumes) AS sigma FROM clipping)
    WHERE list_max(volumes) > list_min(volumes) AND len(kept) < len(volumes)
)
SELECT asset_id, n_bars, n_bars - len(volumes) AS n_removed, rounds,
       list_avg(volumes) AS mu, list_stddev_pop(volumes) AS sigma
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY asset_id)
