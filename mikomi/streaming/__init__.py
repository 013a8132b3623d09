"""Structured Streaming jobs that incrementally update tables as rows, reports and files arrive."""
