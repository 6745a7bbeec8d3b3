"""Forecast which users of an online shop will order next month, and on which day, with Spark."""

__version__ = "0.1.0"
