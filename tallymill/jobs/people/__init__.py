"""Ingestion of person records from delimited text and JSON Lines."""
