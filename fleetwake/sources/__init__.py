"""Data sources and sinks: input tables, Parquet stores, topics and databases."""
