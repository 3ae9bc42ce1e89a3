"""Utilities for publishing and safely updating file-based datasets."""
