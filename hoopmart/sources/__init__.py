"""I/O for Parquet tables, versioned stores, landed files and the upstream API."""
