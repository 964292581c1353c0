"""Group near-duplicate documents by their SimHash fingerprints."""
