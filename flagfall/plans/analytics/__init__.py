"""Analytics queries on the fact table."""
