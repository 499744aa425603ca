"""Shared column expressions for dates, field formats, rating and notification messages."""
