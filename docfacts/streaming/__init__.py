"""Structured Streaming jobs: reply parsing, extraction upserts, document ingest."""
