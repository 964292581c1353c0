"""Write a tokenized corpus as checksummed binary records, and read it back with random access."""
