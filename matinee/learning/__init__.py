"""Models trained on the rating log."""
