"""Fetch quality checks and sentiment analysis for video comments."""
