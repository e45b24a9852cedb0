"""Column expressions: keys, guards and name matching."""
