"""Hourly demand forecasting: time series, features, gradient-boosted trees, evaluation and scoring."""
