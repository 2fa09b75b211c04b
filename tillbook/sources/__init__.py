"""I/O for CSV exports, Parquet tables, published stores and shared scratch space."""
