"""Readers and writers: Parquet tables, CSV, JDBC, JSON records, corpora and stores."""
