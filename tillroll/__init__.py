"""Cleaning, reporting and analysis of retail orders on Apache Spark."""

__version__ = "0.1.0"
