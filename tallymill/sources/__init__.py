"""Batch readers and writers for files, SQL databases and warehouse tables."""
