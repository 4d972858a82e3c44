"""Structured Streaming jobs: file ingestion, fact appends and page flattening."""
