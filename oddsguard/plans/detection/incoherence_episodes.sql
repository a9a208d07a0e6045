-- uses: incoherent_series
WITH starts AS (
    SELECT market_id, minute AS first_minute
    FROM incoherent_series
    WHERE (market_id, minute - INTERVAL 1 MINUTE) NOT IN (SELECT (market_id, minute) FROM incoherent_series)
)
SELECT run.market_id, first_minute, max(minute) AS last_minute, count(*) AS n_minutes,
       min(deviation) AS min_deviation, max(deviation) AS max_deviation
FROM incoherent_series AS run ASOF JOIN starts ON run.market_id = starts.market_id AND minute >= first_minute
GROUP BY ALL
HAVING n_minutes >= 2
