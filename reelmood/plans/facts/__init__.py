"""Queries over annotated reviews and the facts derived from them."""
