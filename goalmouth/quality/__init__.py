"""Data quality checks on the stored tables and audits of the source feed."""
