"""NumPy helpers that run inside Spark tasks, on one bounded Arrow batch at a time."""
