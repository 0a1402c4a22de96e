"""Forecasting and machine learning models for demand, customers and items."""
