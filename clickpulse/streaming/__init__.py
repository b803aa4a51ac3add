"""Structured Streaming forms of the jobs.

Every query takes a streaming DataFrame, keeps its progress in a checkpoint
folder, and writes replay-safe output, so a stopped query restarted from its
checkpoint neither repeats nor loses results.
"""
