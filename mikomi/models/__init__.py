"""Forecasting models: random forests on lags, and trend with multiplicative yearly seasonality."""
