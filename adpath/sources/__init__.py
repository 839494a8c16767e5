"""Schemas, table loaders and CSV readers and writers."""
