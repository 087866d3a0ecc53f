"""Structured Streaming versions of the landing, status-log and sync jobs."""
