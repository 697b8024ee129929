"""Models fitted to the readings: trends, forecasts, anomaly scores and breakdown risk."""
