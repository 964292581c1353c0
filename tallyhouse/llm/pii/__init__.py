"""Replace personally identifiable information (PII) with keyed, format-preserving pseudonyms."""
