"""Test helpers for generating synthetic input and comparing results."""
