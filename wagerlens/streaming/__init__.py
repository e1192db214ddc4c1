"""Structured Streaming versions of the ingest jobs.

Each job reads a landed table as a file stream, keeps its progress in a
checkpoint below the output root, and writes its sink idempotently, so a
stopped job restarts where it left off without emitting anything twice.
"""
