"""Structured Streaming jobs: documents, review alerts, answer log and metrics."""
