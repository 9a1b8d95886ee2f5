"""Column expressions for parsing raw incident text."""
