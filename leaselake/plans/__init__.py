"""Idempotent batch jobs that chain operators and table writes."""
