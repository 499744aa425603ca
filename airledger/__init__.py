"""Spark jobs for data ingestion, billing and reporting at a mobile operator."""

__version__ = "0.1.0"
