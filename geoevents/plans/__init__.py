"""Warehouse models as lazy query plans: typed records, the star schema and the marts. This package writes no data."""
