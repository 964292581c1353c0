"""Training, evaluation and inference for the repeat-purchase model."""
