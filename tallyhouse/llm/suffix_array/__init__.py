"""Exact substring deduplication using a sparse suffix array."""
