"""Operators that turn crawled pages, documents and embeddings into language-model training data.

Nothing else in the library imports this package. The operators read their input more than once,
so pass a table scan or another DataFrame that is deterministic and cheap to recompute.
"""
