"""Demand and inventory analytics on order lines, built on PySpark."""

__version__ = "0.1.0"
