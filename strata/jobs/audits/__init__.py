"""Jobs that audit and profile raw and history tables."""
