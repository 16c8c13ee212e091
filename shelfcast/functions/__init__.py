"""Reusable formulas as Spark SQL expressions.

Each function takes column names or expressions as SQL strings and returns a SQL string for use in
``selectExpr``, ``where`` or the helpers in ``columns``. This passes a whole formula to Spark in one
call, where it runs as generated code. Text from users or data is never interpolated into these
strings; it is passed through ``pyspark.sql.functions.lit``.
"""
