"""Vocabularies, classification and clustering models, and model evaluation."""
