"""Operators of a training-text pipeline: filtering, deduplication, tokenization and scoring."""
