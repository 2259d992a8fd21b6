"""Readers for extracts and delivered files, and writers for results and stored tables."""
