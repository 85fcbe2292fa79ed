"""Column expressions shared by the operators, and SQL-callable functions."""
