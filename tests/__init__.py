"""Library tests, with shared sample shop datasets and comparison helpers."""
