"""Reusable DataFrame-to-DataFrame transformations, independent of any specific table."""
