"""Structured Streaming forms: keyed state processors, runners that commit each
micro-batch once, and streaming jobs and ingest pipelines."""
