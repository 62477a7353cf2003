"""Case models: death risk, length of stay, cause, forecasting, seasonality and record linkage."""
