"""A retail data warehouse, point-in-time features and a repeat-purchase model built on PySpark."""
