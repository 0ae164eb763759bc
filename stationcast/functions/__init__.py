"""Column expressions. All use built-in Spark functions and propagate nulls."""
