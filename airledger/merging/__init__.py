"""Merges from staging into the core tables: upserts, rollbacks and change history."""
