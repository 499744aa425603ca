"""Fraud detection: usage signals, graph analysis and the case queue."""
