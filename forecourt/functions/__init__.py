"""Column expressions for text, numbers, dates, markup and JSON."""
