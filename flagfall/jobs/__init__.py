"""Batch jobs that read sources and stored tables, apply operators, and write to the bronze and gold layers."""
