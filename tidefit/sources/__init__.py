"""I/O for CSV files, versioned Parquet tables, shared storage and small local results."""
