"""Structured Streaming jobs over the observation topic and export folders."""
