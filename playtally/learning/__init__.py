"""Models trained on play data and evaluated on held-out data."""
