"""Incremental updates of the order fact table, and audits of late-arriving data."""
