"""Analyses of the two statistics extracts."""
