"""Health monitoring for the feed and the streaming pipeline."""
