"""Structured Streaming jobs: continuous address ingest, daily arrival
counts, voter matching and cached lookups over arriving keys."""
