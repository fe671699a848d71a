"""Barriometer: Spark analytics on the distribution of public facilities by district and population."""

__version__ = "0.1.0"
