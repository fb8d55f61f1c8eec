"""Column expressions shared across operators, using only Spark's built-in functions."""
