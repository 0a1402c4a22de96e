"""Spark jobs for a multi-tenant retail warehouse and a JSON message feed."""

__version__ = "0.1.0"
