"""Column expressions. All use built-in Spark functions, so they benefit from code generation."""
