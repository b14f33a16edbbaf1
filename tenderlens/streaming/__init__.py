"""Structured Streaming jobs that process incoming award files."""
