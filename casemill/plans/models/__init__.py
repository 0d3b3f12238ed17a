"""Models trained on the unique cases."""
