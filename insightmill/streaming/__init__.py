"""Structured Streaming jobs that keep workspace tables up to date."""
