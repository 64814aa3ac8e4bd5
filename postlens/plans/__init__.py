"""Batch jobs that chain operators and store their results."""
