"""Enrich registrations from manually maintained lookup tables."""
