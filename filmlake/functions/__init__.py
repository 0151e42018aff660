"""Column expressions: JSON field access, buckets, dates, rounding and ratios.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""
