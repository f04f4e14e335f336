"""Structured Streaming jobs that update tables with exactly-once semantics and no limit on late data."""
