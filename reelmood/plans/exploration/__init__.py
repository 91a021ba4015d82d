"""Queries for approximate statistics, search and clustering."""
