-- uses: market_coherence
SELECT (row_number() OVER (ORDER BY minute DESC, market_id))::INT AS place, market_id, minute, outcome_sum, deviation
FROM market_coherence
WHERE is_incoherent
QUALIFY place <= 50
