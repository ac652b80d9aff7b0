"""Batch jobs and reports.

Each is a function of ``(spark, source_dir, ...)`` that returns a DataFrame. A module ``x_sql`` provides a
reference implementation of module ``x`` in plain DuckDB SQL; the tests compare their results.
"""
