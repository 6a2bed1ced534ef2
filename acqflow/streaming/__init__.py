"""Structured Streaming jobs: the new-user count, identity de-duplication, rejects."""
