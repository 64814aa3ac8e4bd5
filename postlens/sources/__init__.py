"""Data I/O: schemas, raw feeds, stored tables and JSON reports."""
