"""Structured Streaming jobs that incrementally update stored tables.

Refunds can arrive months after the sale and pageviews weeks late. All late data must be counted, so
no watermark could ever evict state. The jobs therefore keep no state in the executors: each
micro-batch is merged into a stored table exactly once, and arrival order does not affect results.
"""
