"""Column expressions: whitespace-aware text rules, vector maths, image headers."""
