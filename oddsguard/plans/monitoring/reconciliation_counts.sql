-- uses: reconcile_stream_batch
SELECT reconciliation_status, count(*) AS n FROM reconcile_stream_batch GROUP BY ALL
