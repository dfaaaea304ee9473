"""Structured Streaming jobs over delivery streams, with idempotent micro-batch merges."""
