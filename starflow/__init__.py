"""Starflow: dimensional ETL and reporting for airline ticket feeds, on Spark."""

__version__ = "0.1.0"
