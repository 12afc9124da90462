"""Column expressions for parsing raw cell values."""
