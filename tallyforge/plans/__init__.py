"""Batch jobs, one package per domain.

In each package, `queries` binds the jobs to a directory of tables and `sql` provides equivalent
DuckDB queries for the tests. The other modules define the jobs themselves, which take DataFrames.
"""
