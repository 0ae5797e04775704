"""Jobs that run or preview the load of a single history table."""
