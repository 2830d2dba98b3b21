"""Structured Streaming queries that keep features and scores up to date across restarts."""
