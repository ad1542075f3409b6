"""Regression models and forecasts for touchpoint revenue and campaign performance."""
