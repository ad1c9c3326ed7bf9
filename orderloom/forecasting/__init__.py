"""Next-month sales forecasts, backtesting and feature engineering for forecasting models."""
