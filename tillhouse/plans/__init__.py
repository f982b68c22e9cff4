"""Named queries over a data directory. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory is read-only. Queries that write tables use the new warehouse directory ``output``, or a
temporary directory by default. If a query can be expressed in SQL, the ``<NAME>_SQL`` constant next to it holds
the equivalent DuckDB query, and the tests compare their results.
"""
