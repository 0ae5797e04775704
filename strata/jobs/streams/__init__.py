"""Jobs that run the streaming pipelines on stored tables."""
