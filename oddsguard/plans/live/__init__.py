"""Streaming jobs, each run to completion over a capture."""
