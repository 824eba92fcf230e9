"""Incremental ingestion of delivered bar files with Structured Streaming."""
