"""Models trained on the maintenance history. Training saves a model to a directory, and scoring loads it from there."""
