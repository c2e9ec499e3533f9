"""Readers and writers: Parquet tables, JDBC, SQL text, export files and stores."""
