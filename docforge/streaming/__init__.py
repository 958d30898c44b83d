"""Structured Streaming jobs that incrementally update documents and delivery reports."""
