"""Compute grid carbon intensity and facility emissions from revised hourly readings with Spark."""

__version__ = "0.1.0"
