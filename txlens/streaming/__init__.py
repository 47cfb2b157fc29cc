"""Structured Streaming jobs over the scoring-request and upload-line streams."""
