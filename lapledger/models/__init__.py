"""Models trained on the archive: forecasts, career types and timing fault detection."""
