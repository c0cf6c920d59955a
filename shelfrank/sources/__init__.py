"""Data sources and sinks: input tables, CSV exports, stored tables and scratch tables."""
