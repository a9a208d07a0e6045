-- uses: valid_events as feed, reconciliation_counts
SELECT * FROM reconciliation_counts
