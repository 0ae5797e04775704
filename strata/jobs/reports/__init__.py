"""Reporting jobs that query history tables."""
