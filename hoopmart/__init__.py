"""Spark jobs that load basketball statistics API responses into a validated star schema."""

__version__ = "0.1.0"
