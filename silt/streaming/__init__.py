"""Structured Streaming jobs: file and message streams, window counts, medallion tiers."""
