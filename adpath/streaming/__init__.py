"""Structured Streaming jobs that keep the attribution current as events arrive."""
