"""Billing and scheduling of hourly load."""
