"""Structured Streaming jobs: arriving delivery files, match upserts, the live feed."""
