"""Reusable DataFrame transformations that handle skewed keys."""
