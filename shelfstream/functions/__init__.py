"""Column expressions for text, JSON and timestamps."""
