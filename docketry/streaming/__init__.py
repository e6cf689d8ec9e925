"""Structured Streaming jobs: landing-folder ingest, incremental cases and query-log state."""
