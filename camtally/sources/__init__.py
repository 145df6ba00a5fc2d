"""Parquet I/O for inputs, published results, persisted state and scratch data."""
