"""Scalar and aggregate expressions, composed from Spark's built-in functions.

Each helper takes SQL expressions (usually column names) and returns a SQL expression, so it can be nested
in lambdas and used in `selectExpr`, `F.expr` and view definitions. No Python UDFs are used.
"""
