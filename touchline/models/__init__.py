"""Spark ML models for offer targeting and capacity planning."""
