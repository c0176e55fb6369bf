"""Change detection between releases and incremental updates to stored tables."""
