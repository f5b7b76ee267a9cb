"""Column expressions for dates, text, numbers, strict JSON parsing, and reuse of expensive subexpressions."""
