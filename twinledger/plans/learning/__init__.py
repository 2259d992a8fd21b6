"""Record matching and risk models trained on the data."""
