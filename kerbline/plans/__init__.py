"""Job and report entry points.

Each takes ``(spark, input_dir)``, reads its input tables from that directory and returns a DataFrame. Those that
write output also take an ``output_dir`` (see ``kerbline.sources.workspace``). A module's ``_sql`` counterpart holds
the DuckDB reference queries that the tests compare its results against.
"""
