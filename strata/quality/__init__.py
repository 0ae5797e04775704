"""Data quality checks and profiling for landing files, raw tables and history tables."""
