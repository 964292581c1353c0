"""Detect training documents contaminated with benchmark items."""
