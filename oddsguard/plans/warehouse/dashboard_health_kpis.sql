-- uses: valid_events as feed, ingest_summary, coherence_violations, agreement_rate
SELECT *, if(reject_rate < 2e-2, 'good', 'warn') AS reject_grade, if(violations = 0, 'good', 'bad') AS coherence_grade,
       if(agreement >= 99e-2, 'good', 'warn') AS agreement_grade
FROM ingest_summary POSITIONAL JOIN coherence_violations POSITIONAL JOIN agreement_rate
