"""Reversible formatting of conversations into training texts with a loss mask.

Rendering is vectorized per batch: segment offsets are computed from the segment lengths, then each
segment column is scattered into a single preallocated Arrow buffer.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    replace,
    sort_array,
    struct,
)

from tillbook.llm.common.lookups import prepare_lookup_table
from tillbook.llm.common.ragged import (
    unpack_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tillbook.llm.common.tasks import (
    Columns,
    with_arrow_columns,
    rows_to_column_batches,
    map_batches,
    split_batches,
)

_ESCAPE_CHAR = "\\"
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker. Content therefore cannot be mistaken for a turn boundary, even by a
    parser that only searches for markers. The loss mask covers only ``trained_role`` texts.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    between_turns: str = "\n"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        for marker in (self.opening, self.separator, self.closing):
            overlaps = any(
                marker.endswith(marker[:size]) for size in range(1, len(marker))
            )
            if len(marker) < 2 or _ESCAPE_CHAR in marker or overlaps:
                raise ValueError(
                    f"Marker {marker!r} must have two characters or more, hold no backslash, "
                    "and not end as it begins"
                )

    def escape(self, text: Column, *extra_markers: str) -> Column:
        text = replace(text, lit(_ESCAPE_CHAR), lit(2 * _ESCAPE_CHAR))
        for marker in (self.opening, self.closing, *extra_markers):
            text = replace(
                text, lit(marker), lit(marker[0] + _ESCAPE_CHAR + marker[1:])
            )
        return text

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn of a formatted conversation."""
        pos = 0
        while pos < len(formatted):
            if not formatted.startswith(self.opening, pos):
                raise ValueError(f"No turn begins at character {pos}")
            role_end = formatted.index(self.separator, pos + len(self.opening))
            text_start = role_end + len(self.separator)
            text_end = formatted.index(self.closing, text_start)
            role = formatted[pos + len(self.opening) : role_end]
            yield unescape(role), unescape(formatted[text_start:text_end])
            pos = text_end + len(self.closing) + len(self.between_turns)


def _render_conversations(conversations: pa.Array, template: ChatTemplate) -> Columns:
    """Render lists of escaped turns into formatted texts and loss spans."""
    turns = conversations.flatten()
    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    markers = (
        template.opening,
        template.separator,
        template.closing + template.between_turns,
    )
    opening, separator, closing = (pa.repeat(marker, len(turns)) for marker in markers)
    segments = [opening, turns.field("role"), separator, turns.field("text"), closing]
    segments_per_turn = len(segments)
    text_segment_idx = 3

    def segment_offsets(length_fn: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        return lengths_to_offsets(
            np.column_stack([length_fn(column) for column in segments]).ravel()
        )

    byte_offsets = segment_offsets(pc.binary_length)
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for i, column in enumerate(segments):
        data, offsets = unpack_binary_array(column)
        output[
            concat_ranges(byte_offsets[i:-1:segments_per_turn], np.diff(offsets))
        ] = data
    buffers = [
        None,
        pa.py_buffer(byte_offsets[turn_offsets * segments_per_turn]),
        buffer,
    ]
    texts = pa.Array.from_buffers(pa.large_string(), len(conversations), buffers)

    char_offsets = segment_offsets(pc.utf8_length)
    loss_turns = np.flatnonzero(turns.field("is_trained"))
    loss_segments = loss_turns * segments_per_turn + text_segment_idx
    conv_starts = np.repeat(
        char_offsets[turn_offsets[:-1] * segments_per_turn], np.diff(turn_offsets)
    )[loss_turns]
    span_bounds = [
        char_offsets[loss_segments] - conv_starts,
        char_offsets[loss_segments + 1] - conv_starts,
    ]
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    return [texts, to_list_array(spans, np.searchsorted(loss_turns, turn_offsets))]


def _split_large_conversations(turns_df: DataFrame, max_bytes: int) -> DataFrame:
    """Assign turns to parts and add ``is_whole``, splitting only conversations over ``max_bytes``.

    Oversized conversations are partitioned by turn number range, then each range is split by size.
    """
    turn_bytes = octet_length("role").cast("long") + octet_length("text") + 32
    turn = col("turn").cast("double")
    oversized_df = (
        turns_df.groupBy(col("conv_id").alias("long_id"))
        .agg(
            ceil(F.sum(turn_bytes) / max_bytes).alias("ranges"),
            F.min(turn).alias("low"),
            F.max(turn).alias("high"),
        )
        .filter("ranges > 1")
    )
    relative_pos = (turn - col("low")) / (col("high") - col("low") + 1)
    turn_range = coalesce(
        floor(relative_pos * col("ranges")), col("ranges") + 1, lit(0)
    )
    sort_keys = asc_nulls_last("turn"), "role", "text"
    window = Window.partitionBy("conv_id", "range").orderBy(*sort_keys)
    byte_offset = (
        F.sum(turn_bytes).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_bytes
    )
    return (
        turns_df.join(
            prepare_lookup_table(oversized_df),
            col("conv_id").eqNullSafe(col("long_id")),
            "left",
        )
        .select(
            *turns_df.columns,
            turn_range.alias("range"),
            isnull("ranges").alias("is_whole"),
        )
        .withColumn("place", byte_offset)
        .withColumn("piece", floor(col("place") / max_bytes))
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_part_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as training texts.

    Returns ``(conv_id, part, is_whole, formatted, loss_spans)``. ``loss_spans`` holds the start and
    end offsets, in code points, of each text covered by the loss mask. Each conversation produces
    one row unless it exceeds ``max_part_bytes``, in which case it is split at turn boundaries.
    Concatenating its rows in ``part`` order gives the full text.

    Turns are ordered by turn number, nulls last, with ties broken by role and text. Duplicate rows
    are kept as separate turns, null roles and texts are treated as empty, and rows with a null id
    form a single conversation.
    """
    cleaned_df = turns_df.select(
        "conv_id",
        "turn",
        *[
            coalesce(make_valid_utf8(name), lit("")).alias(name)
            for name in ("role", "text")
        ],
    )
    escaped_turn = struct(
        "place",
        template.escape(col("role"), template.separator).alias("role"),
        template.escape(col("text")).alias("text"),
        (col("role") == template.trained_role).alias("is_trained"),
    )
    parts_df = (
        _split_large_conversations(cleaned_df, max_part_bytes)
        .groupBy("conv_id", "range", "piece", "is_whole")
        .agg(sort_array(collect_list(escaped_turn)).alias("turns"))
        .select("conv_id", struct("range", "piece").alias("part"), "is_whole", "turns")
    )
    added_schema = "formatted string, loss_spans array<struct<start: long, end: long>>"
    return with_arrow_columns(
        parts_df,
        ["turns"],
        lambda turns: _render_conversations(turns, template),
        added_schema,
        ["turns"],
    )


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replace ``formatted`` with ``turns``, an ordered array of roles and texts (empty for null)."""

    def parse_batch(texts: pa.Array) -> Columns:
        return [[list(template.parse(text or "")) for text in texts.to_pylist()]]

    added_schema = "turns array<struct<role: string, text: string>>"
    return with_arrow_columns(
        formatted_df, ["formatted"], parse_batch, added_schema, ["formatted"]
    )


def _audit_conversation(
    parts: Iterable[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    n_turns = loss_chars = formatted_chars = 0
    turns_hash, loss_hash = sha256(), sha256()
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and digests of formatted conversations for reconciliation with the source.

    ``turns_sha256`` covers each role and text, both followed by a line feed. ``loss_sha256`` covers
    the unescaped texts in the loss mask. Hashing is sequential, so the parts of a split conversation
    are streamed one at a time through a single task. Unsplit conversations are not shuffled.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        parts = (part for batch in split_batches(batches) for part in batch.to_pylist())
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
            yield conv_id, *_audit_conversation(conv_parts, template)

    split_df = formatted_df.filter("NOT is_whole").repartition("conv_id")
    split_df = split_df.sortWithinPartitions("conv_id", "part")
    schema = f"""conv_id {dict(formatted_df.dtypes)["conv_id"]}, n_turns long, turns_sha256 string,
        loss_chars long, loss_sha256 string, formatted_chars long"""
    whole_audit_df, split_audit_df = (
        map_batches(
            df, lambda batches: rows_to_column_batches(audit_partition(batches)), schema
        )
        for df in (formatted_df.filter("is_whole"), split_df)
    )
    return whole_audit_df.unionByName(split_audit_df)
