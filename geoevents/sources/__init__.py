"""Read tables and JSON files, and publish tables atomically."""
