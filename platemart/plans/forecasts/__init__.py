"""Forecasts trained on registration data, and their backtests."""
