"""Read-only queries. Each takes ``(spark, data)`` and returns a DataFrame.

``data`` is anything that ``tallyfall.sources.open_tables`` accepts. The ``sql`` folder contains a DuckDB SQL
reference implementation of each query, and the tests check that the results match.
"""
