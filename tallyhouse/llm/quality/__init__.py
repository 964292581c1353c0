"""Score document quality with an additive model that can be inspected as lookup tables."""
