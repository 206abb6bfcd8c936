"""Structured Streaming jobs and a replay harness that runs them over stored logs."""
