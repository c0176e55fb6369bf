"""Load releases, build and publish the warehouse, and query it in SQL."""
