"""Transformations of the retail marts, one module per subject area."""
