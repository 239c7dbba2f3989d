"""Structured Streaming: file-stream loads and running results over the raw order stream."""
