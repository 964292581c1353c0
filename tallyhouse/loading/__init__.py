"""Validated loads of full exports and change feeds into the stored source tables."""
