"""Plain-text feeds of user attributes."""
