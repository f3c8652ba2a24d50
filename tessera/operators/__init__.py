"""Operators: DataFrame-to-DataFrame jobs for text, graphs, models and evaluation."""
