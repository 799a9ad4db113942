"""Imputation and forecasting models for the warehouse, each evaluated on held-out data."""
