"""Forecasting models trained and scored across the cluster."""
