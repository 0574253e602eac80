"""Market basket analysis: co-purchased product pairs and frequent itemsets."""
