"""Continuous jobs: topic ingest, running aggregates and publishing, with checkpointed progress."""
