-- uses: ticks
SELECT asset_id, minute, sum(traded) AS volume FROM ticks GROUP BY ALL HAVING volume IS NOT NULL
