"""Map layers that complement the heat map mart: zoom levels, kernel density, and a sample of individual events."""
