"""Queries that read an input table as a stream and return the resulting output table."""
