"""Column expressions: cleaning, parsing, calendar and change arithmetic."""
