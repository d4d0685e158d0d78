"""Structured Streaming queries that update warehouse tables as data arrives."""
