"""Scalar expression builders that use only Spark's built-in functions.

They take and return Spark SQL strings for use in `selectExpr`, `where` and `F.expr`.
Each expression is sent to the JVM in a single call regardless of its size, which keeps the
fixed overhead per micro-batch low.
"""
