"""Fairline compares bookmaker odds with prediction-market prices on Apache Spark."""

__version__ = "0.1.0"
