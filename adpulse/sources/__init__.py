"""Readers with declared schemas and append-only sinks."""
