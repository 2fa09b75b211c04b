"""Shared corpus utilities: Arrow tasks, ragged arrays, lookup joins, sampling and binary files."""
