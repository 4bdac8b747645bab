"""Retail sales analytics on Spark: clean invoice lines, build marts, profile and report."""

__version__ = "0.1.0"
