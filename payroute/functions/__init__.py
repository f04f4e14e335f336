"""Spark SQL expression builders for time, money, seeded randomness and statistics. All expressions run in the JVM."""
