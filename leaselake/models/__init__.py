"""Estimation, forecasting and scoring models trained on listing data."""
