"""Structured Streaming jobs. Each one resumes after a restart without losing or duplicating rows."""
