"""Location lookup maintenance, name enrichment and per-location summaries."""
