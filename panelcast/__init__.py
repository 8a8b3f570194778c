"""Lagged feature engineering and forecasting on entity x period panels, on Spark."""
