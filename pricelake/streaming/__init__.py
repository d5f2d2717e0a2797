"""Structured Streaming jobs that keep Bronze, Silver, Gold and quotes current."""
