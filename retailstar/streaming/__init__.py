"""Incremental loads: Structured Streaming order and staging loaders, backfill, replay."""
