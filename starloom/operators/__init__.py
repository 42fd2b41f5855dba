"""Reusable distributed DataFrame transformations that are not tied to a specific schema."""
