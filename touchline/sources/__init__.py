"""Readers and decoders that turn stored or raw input into typed rows."""
