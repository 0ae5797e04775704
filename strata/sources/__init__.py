"""Readers and writers for data lake Parquet tables, landed CSV files and the load configuration."""
