"""Schema definitions and I/O for raw tables, CSV files and persisted results."""
