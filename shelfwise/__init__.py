"""Shelfwise: clean, stream, snapshot and segment product listings with Apache Spark."""

__version__ = "0.1.0"
