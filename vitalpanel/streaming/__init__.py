"""Streaming upkeep of the curated assignments and the density panel."""
