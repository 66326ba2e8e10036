"""Structured Streaming jobs: continuously maintained warehouse tables."""
