"""Collect social media posts about listed shares, assign bot scores to their authors, and analyse the activity."""

__version__ = "0.1.0"
