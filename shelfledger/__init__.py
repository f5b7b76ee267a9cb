"""Crawl an online shop into a price and review warehouse, and analyse it, on Apache Spark."""

__version__ = "0.1.0"
