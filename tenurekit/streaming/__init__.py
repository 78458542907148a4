"""Structured Streaming jobs that incrementally update tables as records, requests and scores arrive."""
