"""Readers for topic dumps, the store dump and upload lines, batch and streaming."""
