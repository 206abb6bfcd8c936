"""Idempotent sinks that are safe under batch retries."""
