"""Queries that load and maintain the bronze table."""
