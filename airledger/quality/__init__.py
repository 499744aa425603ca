"""Data quality checks on the feeds and the core tables."""
