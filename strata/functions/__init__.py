"""Column expressions for timestamps, strict string parsing, hashing and row comparison."""
