"""Queries that fit models and apply them."""
