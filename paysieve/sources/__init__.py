"""Utilities for reading raw files and stored tables, and for publishing results."""
