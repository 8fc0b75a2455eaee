"""Column expressions built from Spark's own functions (they stay in codegen)."""
