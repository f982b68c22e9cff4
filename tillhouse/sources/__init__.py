"""Data sources and sinks: staged CSV files, Parquet tables and the warehouse."""
