"""Queries that compute entity weights and vectorize bags."""
