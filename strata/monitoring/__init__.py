"""Reports and models over the run log."""
