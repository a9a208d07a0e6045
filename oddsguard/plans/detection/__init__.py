"""Bar aggregation and detection of price swings, volume outliers and incoherent prices."""
