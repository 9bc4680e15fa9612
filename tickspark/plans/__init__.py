"""Composite jobs: resample-and-fill, refresh of the stored table, ingestion."""
