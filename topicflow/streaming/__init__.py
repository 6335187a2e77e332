"""Structured Streaming jobs: crawl ingest, message dedup and scoring, hourly counts."""
