"""Analytics on deduplicated detections: rankings, trends and associations."""
