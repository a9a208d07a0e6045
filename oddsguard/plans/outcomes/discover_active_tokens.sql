-- uses: listed_tokens
SELECT asset_id, market_id, fetched_at
FROM listed_tokens
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY fetched_at DESC, listing_id DESC) = 1
    AND active AND NOT closed
