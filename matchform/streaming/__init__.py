"""Streaming jobs: keeping published tables current as results arrive."""
