-- uses: minute_bars
SELECT asset_id, mean(volume) AS mu, sqrt(var_pop(volume)) AS sigma, count(*) AS n FROM minute_bars GROUP BY ALL
