"""Column expressions: parsers for raw text and exact arithmetic on amounts."""
