"""Spark jobs that clean, summarise, protect, audit and back up a company's tables."""

__version__ = "0.1.0"
