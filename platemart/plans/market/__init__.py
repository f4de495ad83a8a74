"""Descriptive market analytics: volume trends, rankings and KPIs."""
