"""Readers for the typed tables and raw source files."""
