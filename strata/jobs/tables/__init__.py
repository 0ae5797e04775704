"""Jobs that read, write and hash stored tables."""
