"""Column expressions for money, text, dates, identifiers and JSON."""
