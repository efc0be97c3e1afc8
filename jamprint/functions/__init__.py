"""Spark SQL expression builders for scalar transformations of feed data.

Each function takes SQL expressions, usually column names, and returns a SQL expression. They are
composable and work in ``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``. All compile to
built-in expressions, never raise on bad data in ANSI mode, and ignore the session time zone.
"""
