"""Data sources: the shop, its raw responses, landed files and stored tables."""
