"""Staging views, dimensions, facts, marts and reports."""
