"""Flagfall loads monthly taxi trip files into a bronze layer and a gold star schema, and reports on both."""

__version__ = "0.1.0"
