"""Predefined jobs that run on a directory containing the tables in ``schemas.TABLE_SCHEMAS``.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; any other parameters have defaults.
Input data is never modified: a job that writes works on a copy in a new directory under
``spark.checkpoint.dir`` and returns the output read back from there. Each package's ``sql`` module
contains the equivalent DuckDB SQL queries, which the jobs are tested against.
"""
