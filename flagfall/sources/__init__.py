"""Data sources and storage: published files, stored tables and scratch space."""
