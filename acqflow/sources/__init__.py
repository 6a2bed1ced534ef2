"""Readers for the log, the identity registry and line files, batch and streaming."""
