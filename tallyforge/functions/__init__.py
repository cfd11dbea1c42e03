"""Scalar expressions that take columns and return a single column."""
