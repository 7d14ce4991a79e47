"""Forecasting, estimation and scoring models trained on the sales tables."""
