"""Models trained on the source data."""
