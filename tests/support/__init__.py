"""Test data, unoptimized reference implementations and result comparison helpers."""
