"""Batch jobs and reports.

Each takes ``(spark, source)`` and returns a DataFrame. ``source`` is a folder of Parquet feeds or
a mapping from table names to DataFrames. Jobs that persist data also take ``output``, a folder
from which a later run can resume.

Each ``*_sql`` companion module provides equivalent DuckDB SQL, used as a reference in the tests.
"""
