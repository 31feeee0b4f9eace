"""Column-to-Column functions. All are native expressions and none raises on bad values."""
