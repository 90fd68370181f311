"""Structured Streaming jobs that keep tables current while rows keep arriving."""
