"""Spark jobs for archives of daily weather-station observations."""

__version__ = "0.1.0"
