"""Reports over the unit history and the search log."""
