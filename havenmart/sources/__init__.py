"""Readers and writers for input tables, raw files, the table store, CSV exports and JDBC."""
