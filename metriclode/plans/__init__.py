"""End-to-end jobs. Each takes a Spark session and a data directory, and returns its main result.

Jobs that write output take an ``output_dir``; without one they write to a new directory under
``spark.checkpoint.dir`` and log its name. The ``*_sql`` modules compute the same results in DuckDB
SQL, as independent reference implementations for the tests.
"""
