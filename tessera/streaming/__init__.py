"""Structured Streaming jobs over received text lines: parsing, tokens and windowed folds."""
