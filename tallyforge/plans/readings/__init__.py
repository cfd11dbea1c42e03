"""Features and models for meter readings."""
