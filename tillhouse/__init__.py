"""Tillhouse: load, merge, validate and report retail sales with Apache Spark."""

__version__ = "0.1.0"
