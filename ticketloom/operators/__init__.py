"""Reusable DataFrame transformations, independent of storage paths."""
