"""Models trained on the landed tables."""
