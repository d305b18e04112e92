"""Statistical and ML models of claims data: indexes, forecasts, predictions and segments."""
