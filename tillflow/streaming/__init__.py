"""Structured Streaming jobs that keep the facts, marts and keyed tables current."""
