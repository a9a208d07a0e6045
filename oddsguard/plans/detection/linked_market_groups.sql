-- uses: minute_bars
WITH RECURSIVE swings AS (
    SELECT DISTINCT market_id, minute FROM minute_bars WHERE price_range >= 15e-2
), links AS (
    SELECT one.market_id, other.market_id AS partner
    FROM swings AS one JOIN swings AS other USING (minute)
    WHERE one.market_id <> other.market_id
    GROUP BY ALL
    HAVING count(*) >= 3
), reach AS (
    SELECT DISTINCT market_id, market_id AS member FROM swings
    UNION
    SELECT reach.market_id, partner FROM reach JOIN links ON links.market_id = member
)
SELECT market_id,
       (SELECT count(*) FROM swings WHERE market_id = reach.market_id) AS swing_minutes,
       (SELECT count(*) FROM links WHERE market_id = reach.market_id) AS n_links,
       min(member) AS group_id, count(*) AS group_size
FROM reach
GROUP BY market_id
