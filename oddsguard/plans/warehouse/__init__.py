"""Building, publishing and maintaining stored tables."""
