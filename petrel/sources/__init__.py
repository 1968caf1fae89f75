"""Readers for the input tables, delivered text lines and CSV files."""
