"""Spark pipelines for a commerce database: order holds, ledger metrics, CDC and stock logs."""

__version__ = "0.1.0"
