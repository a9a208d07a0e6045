-- uses: ingested_records as readings, valid_events as feed, market_coherence
SELECT * FROM market_coherence
