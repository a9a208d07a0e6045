WITH objects AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS object FROM market_listings
), texts AS (
    SELECT *, object ->> '$.outcomes' AS outcomes, object ->> '$.outcomePrices' AS prices,
           if((object -> '$.clobTokenIds')::VARCHAR NOT IN ('null', '""', '[]'),
              object ->> '$.clobTokenIds', object ->> '$.clob_token_ids') AS tokens
    FROM objects
), lists AS (
    SELECT * REPLACE (if(json_valid(tokens), tokens, NULL) ->> '$[*]' AS tokens,
                      if(json_valid(outcomes), outcomes, NULL) ->> '$[*]' AS outcomes,
                      if(json_valid(prices), prices, NULL) ->> '$[*]' AS prices)
    FROM texts
), entries AS (
    SELECT *, generate_subscripts(tokens, 1) AS nth FROM lists
)
SELECT listing_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, active, closed, (nth - 1)::INT AS position,
       coalesce(nullif(object ->> '$.conditionId', ''), object ->> '$.condition_id') AS market_id,
       tokens[nth] AS asset_id, outcomes[nth] AS outcome,
       if(isfinite(try_cast(prices[nth] AS DOUBLE)) AND try_cast(prices[nth] AS DOUBLE) >= 99e-2, 1, 0)::BIGINT AS won
FROM entries
WHERE asset_id IS NOT NULL
