"""Predefined queries: functions of ``(spark, data_dir)`` that run a job or an analysis on a directory of tables.

Jobs run against a temporary store, so the input directory is never modified. Each module has a ``*_sql``
counterpart with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
