"""Clustering of brands and type codes, and association rule mining."""
