"""Point-in-time customer features and repeat-purchase labels."""
