"""Readers for the raw topics and lookup tables, and connectors to external systems."""
