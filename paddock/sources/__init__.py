"""Declared raw schemas and readers for landed tables, dated delivery folders and the processed layer."""
