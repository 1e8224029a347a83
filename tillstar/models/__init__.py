"""Models trained on sales and catalogue data."""
