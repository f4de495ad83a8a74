"""Reusable DataFrame transformations that make up the jobs in ``plans`` and ``streaming``."""
