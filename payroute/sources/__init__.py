"""Readers and writers: input tables, raw exports, spreadsheets, job outputs and upserted tables."""
