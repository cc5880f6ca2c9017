"""Column expressions shared across jobs, using only Spark built-in functions."""
