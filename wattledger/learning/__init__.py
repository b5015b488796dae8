"""Models fitted to the hourly series: forecasts, marginal rates and load-shape clusters."""
