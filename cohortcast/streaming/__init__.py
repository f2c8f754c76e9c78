"""Structured Streaming jobs that keep state tables, outputs and monitors up to date."""
