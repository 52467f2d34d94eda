"""Structured Streaming: nightly sale lines ingested as a stream, with running aggregates."""
