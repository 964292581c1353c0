"""Multi-step jobs: warehouse builds and the end-to-end pipeline from export to metrics."""
