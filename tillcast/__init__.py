"""Tillcast: daily store sales forecasting on Apache Spark."""

__version__ = "0.1.0"
