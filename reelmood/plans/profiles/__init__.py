"""Queries that build, publish and summarise profiles."""
