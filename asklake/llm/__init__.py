"""Operators that turn a raw text corpus into training data for language models.

Each module implements one DataFrame operator. ``queries`` applies them to a data directory.
"""
