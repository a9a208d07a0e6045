"""Integrity checks for prediction-market feeds, on Apache Spark."""

__version__ = "0.1.0"
