"""Sales analytics: revenue by category, product, month and customer attribute."""
