"""Rental market analytics on Spark: builds a KPI star schema and rent models from landing zone files."""

__version__ = "0.1.0"
