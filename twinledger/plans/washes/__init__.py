"""Analyses of the two wash extracts."""
