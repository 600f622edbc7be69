"""Models trained on the landed table."""
