"""Trivia jobs: quiz questions ingested in batches from a trivia service."""
