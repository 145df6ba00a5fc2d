"""Data for sharing and testing: samples, masked and randomized copies, and synthetic tables."""
