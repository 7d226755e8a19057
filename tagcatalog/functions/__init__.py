"""Column expressions shared by the operators; all are built from Spark built-in functions."""
