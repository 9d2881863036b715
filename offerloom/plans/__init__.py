"""Batch jobs over a directory of tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take a
``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules hold equivalent DuckDB queries that the tests use as an independent reference.
"""
