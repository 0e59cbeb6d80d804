"""Streaming jobs that keep a migration up to date while its input is still arriving."""
