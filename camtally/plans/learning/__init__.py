"""Models fitted to detections: clustering, forecasting, recommendations and fault detection."""
