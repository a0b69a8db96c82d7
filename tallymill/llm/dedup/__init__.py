"""Document and line deduplication, and benchmark decontamination."""
