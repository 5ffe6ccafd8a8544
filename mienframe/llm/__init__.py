"""Operators that turn crawled pages and raw documents into training data for language models.

Unless documented otherwise, null text is treated as an empty string, text is never truncated,
and offsets are zero-based, end-exclusive and measured in code points.
"""
