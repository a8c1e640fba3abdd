"""Models trained on recording metadata."""
