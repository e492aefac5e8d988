"""Predefined queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds the service's tables as ``<name>.parquet``. A query runs the production job with
its default parameters and writes any output to a new directory under the shared work directory.
Each ``*_sql`` module defines the expected results of the corresponding queries in DuckDB SQL.
"""
