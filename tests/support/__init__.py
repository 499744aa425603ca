"""Synthetic billing data, naive reference implementations of the jobs, and comparison helpers."""
