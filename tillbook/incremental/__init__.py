"""Incremental updates that merge numbered batches into fact tables without a full rebuild."""
