"""Ingestion of feed files into staging: validation, quarantine, load logs and archiving."""
