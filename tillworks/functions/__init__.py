"""Column expressions for text, dates, money and JSON."""
