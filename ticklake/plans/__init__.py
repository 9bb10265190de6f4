"""Composed jobs: ingest, reports, test suites and snapshots."""
