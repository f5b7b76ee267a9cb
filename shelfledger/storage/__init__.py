"""Storage backends: versioned Parquet tables, relational databases and the shared scratch folder."""
