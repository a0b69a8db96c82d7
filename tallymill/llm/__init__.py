"""Text corpus preprocessing for language model training.

The operators cover web text extraction, quality filtering, language identification, deduplication,
benchmark decontamination and tokenization. Nothing else in the library depends on this package.
"""
