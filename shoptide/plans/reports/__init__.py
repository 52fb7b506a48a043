"""Daily reports across subject areas that reuse the jobs' transformations in batch mode."""
