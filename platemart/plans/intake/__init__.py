"""Data ingestion and export: yearly files, deliveries, macro sheets and exports."""
