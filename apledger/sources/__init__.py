"""Readers of the pipeline's input tables."""
