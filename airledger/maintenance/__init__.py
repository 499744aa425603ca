"""Maintenance of the core tables: deletes, archiving, repairs and summaries."""
