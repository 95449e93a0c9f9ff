"""Tillhouse: Spark jobs for an e-commerce analytics warehouse."""

__version__ = "0.1.0"
