-- uses: ingested_records as readings, build_marts
SELECT * FROM build_marts WHERE mart NOT IN ('minute_bars', 'volume_anomalies', 'recent_flags')
