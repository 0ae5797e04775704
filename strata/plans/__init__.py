"""Jobs that modify stored tables: ingestion, history loads, end-to-end staging runs and maintenance."""
