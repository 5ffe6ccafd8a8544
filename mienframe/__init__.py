"""Facial-expression datasets on Spark: ingest, split, balance, augment, train, score, report."""

__version__ = "0.1.0"
