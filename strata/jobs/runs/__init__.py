"""Jobs that cover all configured loads, and fault-injection drills."""
