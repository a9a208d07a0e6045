-- uses: minute_bars
SELECT *,
       if(count(*) OVER asset >= 6 AND max(volume) OVER asset > min(volume) OVER asset,
          (volume - mean(volume) OVER asset) / stddev_pop(volume) OVER asset, NULL) AS z
FROM minute_bars
WINDOW asset AS (PARTITION BY asset_id)
