"""Batch jobs. Each takes its inputs and an output directory, then writes and returns its result."""
