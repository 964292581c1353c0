"""Schemas, constraints and readers for the six source tables."""
