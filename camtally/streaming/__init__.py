"""Structured Streaming jobs over incoming Parquet files.

Jobs never drop late data, and they recover from restarts without losing or duplicating rows.
"""
