"""Column expressions shared by the operators: parsing, rounding, text, measures."""
