"""Exact maximum inner product search over quantised vectors."""
