"""Structured Streaming jobs that incrementally update tables as lab data arrives."""
