"""Column expressions: every derived field of the mart as a built-in Spark expression."""
