"""Models trained on sales data."""
