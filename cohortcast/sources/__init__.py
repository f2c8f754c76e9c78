"""Readers and writers: declared schemas, raw files, scratch tables and the worker state."""
