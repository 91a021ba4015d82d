"""Queries over raw review files and label files."""
