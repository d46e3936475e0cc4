"""Structured Streaming jobs that keep page tables current as rows arrive."""
