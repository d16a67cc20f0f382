"""Column-level helpers built only from Spark's own functions (no Python UDFs)."""
