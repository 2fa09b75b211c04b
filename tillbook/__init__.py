"""Sales and web analytics for an online shop, on Apache Spark."""

from tillbook.operators.slicing import evaluate, slice_star
from tillbook.operators.star import Star
from tillbook.plans.star_schema import open_star
from tillbook.session import build_session
from tillbook.sources.store import Store
from tillbook.sources.tables import Tables, open_tables

__all__ = [
    "Star",
    "Store",
    "Tables",
    "build_session",
    "evaluate",
    "open_star",
    "open_tables",
    "slice_star",
]
