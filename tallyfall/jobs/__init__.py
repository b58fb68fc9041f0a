"""Jobs that write tables. Each takes ``(spark, data, output)`` and returns a DataFrame read back from its output.

``output`` is the location of a ``TableStore``. Jobs validate their output before publishing it, so they can be
safely interrupted and rerun. If ``output`` is omitted, the job does a dry run in scratch space.
"""
