"""Spark jobs for a retail bank's transactions and deposit agreements."""

__version__ = "0.1.0"
