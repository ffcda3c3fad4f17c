"""Reusable DataFrame transformations that work on any table."""
