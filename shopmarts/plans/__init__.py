"""Builds: how the transformations are chained and stored for a run."""
