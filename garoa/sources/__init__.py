"""Data sources and sinks: the weather API, JSON directories, Parquet tables and JDBC."""
