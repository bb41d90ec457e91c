"""Queries that replay a snapshot through the streaming jobs."""
