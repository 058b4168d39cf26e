"""Suggestion jobs: shared interests of linked users, and question and topic recommendations."""
