"""Structured Streaming jobs. Each resumes from its output directory and handles late data."""
