"""Validation, ingestion and comparison of the CSV files delivered by the two systems."""
