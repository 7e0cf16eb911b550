"""Batch jobs that load feed data into the star schema and maintain its tables."""
