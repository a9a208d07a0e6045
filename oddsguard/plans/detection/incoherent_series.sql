-- uses: market_coherence
SELECT market_id, minute, deviation, abs(deviation) AS abs_deviation FROM market_coherence WHERE is_incoherent
