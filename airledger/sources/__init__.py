"""Data sources and storage: table schemas, feed files and the warehouse."""
