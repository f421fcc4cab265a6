"""Structured Streaming jobs: validation of arriving changes and files, incremental summaries and merges."""
