"""Data sources and sinks: captures, topics, lake zones and marts."""
