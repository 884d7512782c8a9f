"""Data sources and sinks: CSV folders, Parquet tables, scratch storage and JDBC."""
