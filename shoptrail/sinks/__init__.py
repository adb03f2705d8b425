"""Output sinks: Parquet tables, SQL databases, key-value stores, topics and the console."""
