"""Structured Streaming jobs that incrementally update tables and results as data arrives."""
