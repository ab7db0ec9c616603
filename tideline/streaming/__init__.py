"""Structured Streaming forms of the jobs, their runner and stateful logic."""
