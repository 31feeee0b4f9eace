"""Slow, pure-Python reference implementations for testing logic that SQL cannot express."""
