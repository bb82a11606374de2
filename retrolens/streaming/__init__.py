"""Incrementally update cohorts, features, pairs and metrics with Structured Streaming."""
