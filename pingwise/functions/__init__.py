"""Column expressions shared by the operators (geodesy, rounding, text, calendar)."""
