"""Data quality checks for incoming responses and warehouse tables."""
