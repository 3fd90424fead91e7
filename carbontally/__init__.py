"""Ingest, aggregate and audit emission readings reported by organizations, using PySpark."""

__version__ = "0.1.0"
