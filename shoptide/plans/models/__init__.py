"""Models that train on the detail layers and score the most recent days."""
