"""Column expressions: parsing, calendar arithmetic, literals and report measures."""
