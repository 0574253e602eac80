"""Customer analytics: purchase totals, purchase frequency, lifecycle flows and households."""
