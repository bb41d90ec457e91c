"""Queries that load, merge and publish the star schema."""
