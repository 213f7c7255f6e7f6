"""Row-level rules.

Each function takes SQL expressions (usually column names) and returns a Spark SQL expression string, for use in
``selectExpr``, ``where``, ``expr`` or ``spark.sql``. The expressions run in the JVM and support batch and streaming.
"""
