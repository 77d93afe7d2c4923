"""Models trained on run history."""
