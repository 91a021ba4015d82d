"""Queries that train, evaluate and apply classifiers."""
