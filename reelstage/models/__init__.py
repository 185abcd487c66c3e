"""Models trained on the staged data. Each is evaluated on held-out data."""
