"""Structured Streaming jobs: file ingest to bronze, streaming gold, daily volume with a lateness bound."""
