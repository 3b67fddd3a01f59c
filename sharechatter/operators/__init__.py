"""Reusable DataFrame transformations for the jobs and analyses."""
