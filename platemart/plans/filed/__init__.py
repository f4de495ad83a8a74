"""Evaluate and consolidate the forecasts filed by selling companies."""
