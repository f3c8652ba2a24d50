"""Column-level building blocks (parsing, hashing, vector arithmetic)."""
