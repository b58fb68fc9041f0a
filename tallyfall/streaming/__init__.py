"""Streaming tables that are updated incrementally as sales, deductions and corrections arrive.

Each job takes streaming DataFrames, from ``read_parquet_stream`` or any other source with the declared columns,
and returns a ``LiveTable``. Late rows are never dropped, and results do not depend on arrival order,
batch size or restarts.
"""
