"""Tidegate: data quality gates, windowed counts and table maintenance for clickstreams on Spark."""

__version__ = "0.1.0"
