"""Column expressions and the global dashboard filters."""
