"""Maintenance jobs that backfill, repair and prune history tables outside the regular loads."""
