"""Incremental jobs on Structured Streaming: ingest, daily counts, live scorecard."""
