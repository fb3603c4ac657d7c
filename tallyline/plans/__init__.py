"""Reports as DataFrame -> DataFrame functions, plus their SQL-text forms.

Each report takes its input tables as DataFrames and returns a lazy DataFrame; nothing is
collected.  Modules also carry DuckDB SQL stating each report's result independently of Spark
(constants ending in ``_SQL``), used by the test-suite as a brute-force check.
"""
