"""Column expressions that clean text, parse typed values and derive keys."""
