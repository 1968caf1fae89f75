"""Incremental jobs on Structured Streaming: counting, ingesting and scoring as data arrives."""
