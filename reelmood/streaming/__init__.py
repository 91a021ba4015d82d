"""Streaming jobs. Each incrementally updates an output table and resumes from its own checkpoint."""
