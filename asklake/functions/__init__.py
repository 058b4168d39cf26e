"""Column expressions. None require a shuffle, so all work in both batch and streaming queries."""
