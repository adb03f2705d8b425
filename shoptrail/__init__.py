"""Clickstream and ad-click analytics for web shops, on Apache Spark."""

__version__ = "0.2.0"
