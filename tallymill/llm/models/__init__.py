"""Lightweight models trained on the corpus: main text extraction, quality and language ID."""
