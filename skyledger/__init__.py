"""Incremental, revision-aware processing of hourly weather readings on Apache Spark."""

__version__ = "0.1.0"
