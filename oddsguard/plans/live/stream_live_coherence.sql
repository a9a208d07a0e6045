-- uses: current_totals as totals, market_coherence
SELECT * FROM market_coherence
