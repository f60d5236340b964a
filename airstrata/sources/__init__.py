"""Data sources and sinks: the stage folder, Parquet tables and scratch storage."""
