"""Structured Streaming consumers. Each maintains its own checkpoint and output tables."""
