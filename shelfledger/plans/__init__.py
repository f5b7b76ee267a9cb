"""Batch jobs that crawl the shop, parse its responses and load the warehouse."""
