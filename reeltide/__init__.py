"""A Spark warehouse and analytics library for daily snapshots of a popular movies list."""

__version__ = "0.1.0"
