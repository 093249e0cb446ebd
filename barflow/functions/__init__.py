"""Column expressions: date parsing, calendar terms, number checks, contrasts."""
