"""Predefined queries that take ``(spark, data_dir)`` and read a folder of the service's tables.

Queries write only to new scratch folders. A query that can be expressed in SQL has a matching
``*_SQL`` constant in the DuckDB dialect, and the tests compare the two results.
"""
