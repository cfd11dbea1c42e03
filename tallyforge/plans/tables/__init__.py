"""CSV ingestion and indexing for stored tables with arbitrary schemas."""
