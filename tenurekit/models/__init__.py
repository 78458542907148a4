"""Feature preparation, the ten classifiers, and model comparison, tuning and persistence."""
