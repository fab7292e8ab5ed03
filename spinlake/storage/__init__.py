"""Directory-based Parquet tables and restart-safe write operations."""
