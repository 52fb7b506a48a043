"""Data quality: rejected and duplicate messages at ingestion, and data loss in downstream jobs."""
