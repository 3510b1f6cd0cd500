"""Incremental jobs on Structured Streaming with restartable progress."""
