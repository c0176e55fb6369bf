"""A Spark warehouse and analytics library for georeferenced hazards, landmarks and anomalies."""

__version__ = "0.1.0"
