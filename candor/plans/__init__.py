"""Whole jobs over one input folder: each function takes (spark, root) and returns a DataFrame."""
