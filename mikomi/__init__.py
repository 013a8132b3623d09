"""Mikomi: load, explore and forecast many monthly sales series with Apache Spark."""

__version__ = "0.1.0"
