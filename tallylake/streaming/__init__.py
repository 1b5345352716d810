"""Structured Streaming jobs that incrementally update bronze, silver and running totals as data arrives."""
