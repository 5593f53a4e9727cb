"""Data I/O: schema definitions, CSV files, typed tables and scratch storage."""
