"""Maximum inner product search using a hierarchical k-means tree."""
