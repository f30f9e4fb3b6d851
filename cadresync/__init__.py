"""Synchronise personnel and training records from web services into tables using Spark."""

__version__ = "0.1.0"
