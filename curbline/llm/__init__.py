"""Corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization."""
