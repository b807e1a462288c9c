"""Forecasting, risk scoring and clustering models, each reported with evaluation metrics."""
