"""Column expressions composed only of built-in Spark functions, with no Python UDFs."""
