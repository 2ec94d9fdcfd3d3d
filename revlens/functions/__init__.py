"""Column expressions: text cleaning, tokens, arrays, dates."""
