"""Batch transforms and reports.

Each module defines DataFrame-to-DataFrame transforms, followed by queries of the form
``query(spark, data_dir)`` that apply them to a dataset directory. Each ``*_sql`` module holds the
DuckDB SQL reference implementation of the corresponding module, which the tests compare against.
"""
