"""Structured Streaming jobs: page-view sessions and the landing-folder watch."""
