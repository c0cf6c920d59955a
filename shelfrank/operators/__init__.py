"""Reusable DataFrame transformations shared by all jobs."""
