"""Storage layer: versioned Parquet tables, shared scratch space and JDBC databases."""
