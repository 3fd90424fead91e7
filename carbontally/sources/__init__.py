"""Sources and sinks: Parquet tables, topics and relational databases."""
