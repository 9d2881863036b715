"""Training, saving, loading and applying the eight offer models."""
