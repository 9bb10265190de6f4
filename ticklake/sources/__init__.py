"""Readers for landed inputs: API pages, the message log and stored tables."""
