"""Rankings and forecasting from temperature readings."""
