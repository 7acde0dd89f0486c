"""Composed plans: jobs over a folder of input tables, and the staged pipeline."""
