"""Data quality audits for source files, bronze and gold, and the tables that store their results."""
