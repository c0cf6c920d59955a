"""Persisted tables that are updated incrementally, one batch at a time."""
