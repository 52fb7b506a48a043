"""Dimension tables: change routing rules and the product catalogue."""
