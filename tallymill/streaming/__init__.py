"""Structured Streaming sources, sinks, windows, and result tables that persist across restarts."""
