"""Score documents for toxicity, handling obfuscated spellings and distinguishing direct abuse from quotation."""
