"""Structured Streaming jobs that ingest into the lakes and update results incrementally as rows arrive."""
