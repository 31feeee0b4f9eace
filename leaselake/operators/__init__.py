"""DataFrame transformations for the daily pipeline, and their shared skew-safe helpers."""
