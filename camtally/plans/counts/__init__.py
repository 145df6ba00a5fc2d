"""Detection deduplication, with exact counts and rankings by location and item."""
