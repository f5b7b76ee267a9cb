"""Reports built on the price and review star schemas."""
