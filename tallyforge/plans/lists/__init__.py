"""Combinatorial expansion of item lists."""
