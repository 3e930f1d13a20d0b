"""Structured Streaming jobs: till export ingest and live monthly sales."""
