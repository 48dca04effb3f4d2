"""Column expressions shared by the operators (day bounds, keys, JSON)."""
