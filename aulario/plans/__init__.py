"""Job entry points. Each takes ``(spark, data_dir)``, reads its tables from ``data_dir`` and returns a DataFrame.

Many jobs share two optional arguments. ``store`` is the location of a stored catalog, which is created
from the input tables if it does not exist. ``output`` is the path for a result table or model. A job that
must write and is given no location uses a new directory under ``spark.checkpoint.dir``.

A job module's companion ``_sql`` module holds the DuckDB reference queries that the tests compare against.
"""
