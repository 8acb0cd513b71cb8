"""Scalar and aggregate expressions composed entirely of Spark's built-in functions.

Each function takes and returns Spark SQL expression strings for use in ``selectExpr``, ``where``, ``F.expr``
or a SQL statement. A whole expression reaches the JVM in one call, whereas a tree of ``Column`` objects
needs several calls per node, which would dominate the run time of short queries. Free-form user input is
never interpolated into an expression, only values validated against a pattern or an allowlist.
"""
