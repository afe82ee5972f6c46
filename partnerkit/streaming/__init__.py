"""Structured Streaming jobs: contract ingestion and continuous catalog upserts."""
