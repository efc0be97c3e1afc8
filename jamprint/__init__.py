"""Jamprint clusters road locations by their daily congestion pattern using Apache Spark."""

__version__ = "0.1.0"
