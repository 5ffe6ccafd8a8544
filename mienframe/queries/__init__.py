"""Predefined jobs and reports for a project folder (see ``mienframe.sources.tables``).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also take
``output``, which defaults to a new folder under ``spark.checkpoint.dir``. The ``*_sql`` modules
contain equivalent DuckDB SQL queries, which the tests use as a reference.
"""
