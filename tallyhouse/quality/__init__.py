"""Data quality tests: definitions, failure counts and failing rows."""
