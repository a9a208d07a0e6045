"""Ingestion and normalization of venue frames into canonical events."""
