"""Research analyses of associations between event categories and their trends over time."""
