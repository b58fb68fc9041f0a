"""Fitted models. Each takes ``(spark, data)``, trains on all history outside the holdout set, and returns estimates.

Models with an ``output`` argument save their fitted parameters there as small tables, which a separate function
uses to score new data without retraining.
"""
