"""Readers and writers: landed JSON, the staging CSV, the Parquet warehouse, JDBC and SQL views."""
