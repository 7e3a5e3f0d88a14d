"""Spark jobs that turn a shop's fetched pages into product, price, category and review tables."""

__version__ = "0.1.0"
