"""Search analytics jobs."""
