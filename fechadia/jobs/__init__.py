"""Batch jobs that take inputs and output paths, write their results and raise on failure."""
