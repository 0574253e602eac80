"""Win-back campaign launches and revenue attribution."""
