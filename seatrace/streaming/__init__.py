"""Streaming and incremental jobs over arriving log lines."""
