"""Restart-safe Structured Streaming jobs that consume the news topic."""
