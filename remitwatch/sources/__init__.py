"""Readers and writers for Parquet tables, CSV file drops, JDBC and job output directories."""
