"""Bulk loading of integer CSV files, and lookups in the loaded table."""
