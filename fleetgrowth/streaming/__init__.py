"""Structured Streaming jobs that keep aggregate tables current as source files land."""
