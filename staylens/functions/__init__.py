"""Column expressions and small aggregation helpers built from Spark's own functions."""
