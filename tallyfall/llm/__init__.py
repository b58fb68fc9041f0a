"""Text preprocessing for LLM training: filtering, deduplication, mixing, formatting and output.

The operators take and return DataFrames or columns; ``queries`` applies each to a directory of tables. Nothing else
in the library depends on this package.
"""
