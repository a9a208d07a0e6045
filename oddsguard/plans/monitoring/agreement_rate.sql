-- uses: reconcile_stream_batch
SELECT mean((in_stream AND in_batch)::INT) AS agreement FROM reconcile_stream_batch
