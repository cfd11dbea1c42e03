"""Readers, writers, stored tables and generated data."""
