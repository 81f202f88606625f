"""Structured Streaming jobs: raw CSV folders and raw rows into the fact, and
running aggregates, deduplication and first purchases over a stream of sales."""
