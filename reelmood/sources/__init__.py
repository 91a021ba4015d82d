"""Readers and writers for input tables, text files, stage outputs and incremental tables."""
