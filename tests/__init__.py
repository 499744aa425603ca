"""Tests for the airledger library."""
