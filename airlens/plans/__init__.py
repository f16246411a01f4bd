"""Predefined queries over the tables in a data directory, which ``Snapshot`` locates and reads.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that wrap a write job run it in a new scratch
directory and return its output, so the snapshot is never modified.

Each query module has a matching ``*_sql`` module with equivalent DuckDB SQL, used as the reference in tests.
"""
