"""Joins, windows, quantiles and row numbering that handle skewed keys with exact results."""
