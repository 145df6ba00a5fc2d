"""Inbox ingestion: validate new deliveries and incrementally update stored results."""
