"""Corpus deduplication: remove near-duplicate documents and lines shared by many documents."""
