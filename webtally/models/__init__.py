"""Lightweight models for retention prediction and traffic forecasting."""
