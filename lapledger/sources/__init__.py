"""Data sources and sinks: exports, CSV, JSON, SQL databases and stored tables."""
