"""Jobs that ingest CSV files from the landing zone into the lake."""
