"""Imputation and forecasting models for the curated table."""
