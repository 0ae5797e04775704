"""Jobs that report on the run log."""
