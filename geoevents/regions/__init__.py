"""Regional analyses across grid cells: neighbourhoods, zones, named territories and region similarity."""
