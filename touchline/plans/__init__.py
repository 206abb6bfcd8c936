"""Batch jobs: each reads its inputs, writes its tables and returns the stored result."""
