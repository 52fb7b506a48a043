"""Shared streaming utilities: storage locations, output tables, event time and retained history."""
