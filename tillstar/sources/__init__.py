"""Sources and sinks: CSV, Parquet, stored tables and relational databases."""
