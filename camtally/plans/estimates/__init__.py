"""Approximate results from sketches and samples, for when full deduplication is too expensive."""
