"""Queries that extract entity mentions from text."""
