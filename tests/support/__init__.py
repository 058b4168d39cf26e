"""Shared test helpers: small tables, comparison utilities and reference graph algorithms."""
