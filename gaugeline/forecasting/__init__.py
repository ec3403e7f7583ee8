"""Training examples, models and their evaluation."""
