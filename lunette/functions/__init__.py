"""Column -> Column helpers: text, numbers, lens rules, tags, vectors, hashing."""
