"""Column expression helpers. All use native Spark expressions and are independent of the session time zone."""
