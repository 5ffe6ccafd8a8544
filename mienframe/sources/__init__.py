"""Readers and writers for CSV datasets, images, checkpoints and result tables."""
