"""Byte-level BPE encoding and decoding with a pretrained vocabulary."""
