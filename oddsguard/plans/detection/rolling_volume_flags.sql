-- uses: volume_buckets as buckets
SELECT asset_id, minute, volume, count(*) OVER past AS n_history, mean(volume) OVER past AS mu,
       stddev_pop(volume) OVER past AS sigma, (volume - mu) / sigma AS z
FROM buckets
WINDOW past AS (PARTITION BY asset_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY n_history >= 5 AND max(volume) OVER past > min(volume) OVER past AND z >= 3 - 1e-9
