"""Column expressions: keyword categories, code prefixes, flags, dates and seeded hashes."""
