"""Queries that match texts and profiles against profiles."""
