-- uses: settled_tokens
SELECT market_id, asset_id, outcome, won, min(fetched_at) OVER token AS first_closed_at, fetched_at AS last_fetched_at,
       min(won) OVER token < max(won) OVER token AS was_revised
FROM settled_tokens
WINDOW token AS (PARTITION BY asset_id)
QUALIFY row_number() OVER (token ORDER BY fetched_at DESC, listing_id DESC, position) = 1
