"""Published reports of the most detected items: overall, per location and per day."""
