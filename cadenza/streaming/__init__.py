"""Structured Streaming loads: staging, fact rows, users, time and hourly counts from file streams."""
