"""Publish customer records, validate them against a city list and route them with Spark."""

__version__ = "0.1.0"
