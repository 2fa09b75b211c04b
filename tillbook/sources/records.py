"""Parse records from CSV files in which lines do not map one-to-one to records.

Spark's reader either splits a file at any line, or reads it in one task and lets an unclosed quote
consume the rest of the file. This module reads lines in parallel splits and then reassembles them:

- A line that ends inside quotes continues until its field is properly closed, that is, by a quote
  before a comma or the end of a line. Line breaks in the field are preserved exactly.
- If the next quote is of any other kind, or the file ends first, the quote is unclosed. Only that
  line is corrupt, and the lines after it are parsed independently.

A line that neither opens nor can continue a quoted field is a complete record and is not shuffled.
Whether any other line starts inside quotes depends on the preceding lines. Window functions compute
this per block of lines for both initial states, and a summary row per block selects the actual one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from tillbook.frames import union_all
from tillbook.schema import CORRUPT_RECORD_COLUMN, Table
from tillbook.sources.files import escape_glob
from tillbook.sources.scratch import materialize

# A multiline record above this size is treated as an unclosed quote followed by separate lines. No
# valid row comes near the limit, and it keeps two stray quotes from enclosing half a file.
MAX_RECORD_BYTES = 2**17

# A quote within an unquoted field is a literal character.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'

# Bound the window partition size and the approximate bytes sorted per task, for any file size.
_LINES_PER_BLOCK = 2**16
_BYTES_PER_TASK = 8 * 2**20
_ROW_OVERHEAD_BYTES = 64

_BLOCK_KEY = ["file", "split", "stretch"]


def _block_window() -> WindowSpec:
    return Window.partitionBy("block").orderBy("number")


def _preceding_blocks_window() -> WindowSpec:
    file_window = Window.partitionBy("file").orderBy("split", "block")
    return file_window.rowsBetween(Window.unboundedPreceding, -1)


def _ends_inside_quotes(line: Column) -> Column:
    return line.contains('"') & line.rlike(rf"\A{_UNCLOSED_QUOTE_PATTERN}")


def find_irregular_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the URIs of the files that Spark's line-by-line CSV reader would parse incorrectly.

    These contain a line that ends inside quotes, or a whitespace-only line, which Spark skips.
    """
    line = col("value")
    is_blank = (line < "!") & line.rlike(r"\A[\x00-\x20]+\z")
    lines = spark.read.text([escape_glob(path) for path in paths])
    irregular_lines = lines.filter(_ends_inside_quotes(line) | is_blank)
    return irregular_lines.select("_metadata.file_path").distinct()


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their position in the file, preserving carriage returns."""
    lines = spark.read.text(escape_glob(path), lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("number"),
        col("value").alias("line"),
    )
    return lines.withColumn("stretch", expr(f"number DIV {_LINES_PER_BLOCK}"))


def _add_quote_transitions(lines: DataFrame) -> DataFrame:
    """Flag how each line changes the quote state, from a record start and from inside quotes."""
    line = col("line")

    def end_quote_followed_by(pattern: str) -> Column:
        return line.contains('"') & line.rlike(
            rf'\A{_QUOTED_CONTENT_PATTERN}"{pattern}'
        )

    return lines.withColumns(
        {
            "opens": _ends_inside_quotes(line),
            "closes": end_quote_followed_by(
                rf"(?:,(?!{_UNCLOSED_QUOTE_PATTERN})|\r?\z)"
            ),
            "breaks": end_quote_followed_by(r"(?!,|\r?\z)"),
        }
    )


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return one row per block of lines in a split. ``block`` is the number of its first line."""
    opens = col("opens")
    closes = col("closes")
    breaks = col("breaks")
    row_bytes = octet_length("line") + _ROW_OVERHEAD_BYTES
    blocks = lines.groupBy(*_BLOCK_KEY).agg(
        F.min("number").alias("block"),
        F.max("number").alias("last"),
        bool_or(opens).alias("opens"),
        max_by(opens, when(opens | closes | breaks, col("number"))).alias(
            "may_end_inside"
        ),
        F.sum(when(opens | ~breaks, row_bytes)).alias("bytes_to_trace"),
    )
    may_begin_inside = last("may_end_inside", ignorenulls=True).over(
        _preceding_blocks_window()
    )
    return blocks.select(
        *_BLOCK_KEY,
        "block",
        "last",
        "bytes_to_trace",
        (opens | may_begin_inside.eqNullSafe(True)).alias("may_have_open_quote"),
        (
            (col("split") == 0) & (count("*").over(_preceding_blocks_window()) == 0)
        ).alias("begins_file"),
    )


def _drop_header_lines(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join lines to their block summary and drop the header line of each file."""
    is_first_line = col("begins_file") & (col("number") == col("block"))
    # A file with CR-only line endings is read as a single line, which must not be dropped.
    is_header = is_first_line & ~col("line").rlike(r"\r[^\r]")
    return lines.join(blocks, _BLOCK_KEY).filter(~is_header)


def _compose_quote_transitions(
    flips_state: Column, forced_state: Column, window: WindowSpec
) -> tuple[Column, Column]:
    """Compose quote transitions over ``window``, where a row can force the state or flip it.

    Return ``(fixed, flipped)``. The resulting state is ``fixed``, or the initial state if that is
    null, XOR ``flipped``.
    """
    flip_parity = (
        count_if(flips_state).over(window.rowsBetween(Window.unboundedPreceding, 0)) % 2
        == 1
    )
    fixed = last(forced_state != flip_parity, ignorenulls=True).over(window)
    return fixed, coalesce(count_if(flips_state).over(window), lit(0)) % 2 == 1


def _add_candidate_quote_states(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Add each line's state for both initial states of its block: ``if_outside``, ``if_inside``.

    The input may omit lines that are complete records, except for the first and last of a block.
    """
    line_number, opens, closes, breaks = map(
        col, ("number", "opens", "closes", "breaks")
    )
    follows_gap = (
        line_number - coalesce(lag(line_number).over(_block_window()), line_number) > 1
    )
    forced_state = when((opens != closes) | breaks, opens)
    preceding_window = _block_window().rowsBetween(Window.unboundedPreceding, -1)
    fixed, flipped = _compose_quote_transitions(
        opens & closes, forced_state, preceding_window
    )

    def build_state(starts_inside: bool) -> Column:
        is_continuation = (
            coalesce("fixed", lit(starts_inside)) != col("flipped")
        ) & ~breaks
        return struct(
            F.max(when(~is_continuation, line_number))
            .over(_block_window())
            .alias("record"),
            is_continuation.alias("continues"),
            when(is_continuation, ~closes).otherwise(opens).alias("ends_inside"),
        )

    states = build_state(False).alias("if_outside"), build_state(True).alias(
        "if_inside"
    )
    return (
        lines.repartition(num_partitions, "block")
        .withColumn("breaks", breaks | follows_gap)
        .withColumns({"fixed": fixed, "flipped": flipped})
        .select("block", "number", "line", *states)
    )


def _assign_record_ids(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Resolve each line's quote state and ``record`` id, the number of the record's first line."""
    state = when(col("entered_inside"), col("if_inside")).otherwise(col("if_outside"))
    from_outside = col("if_outside.ends_inside")
    from_inside = col("if_inside.ends_inside")
    forced_state = when(from_outside == from_inside, from_outside)
    fixed, flipped = _compose_quote_transitions(
        from_outside & ~from_inside, forced_state, _preceding_blocks_window()
    )
    previous_record_id = last(state["record"], ignorenulls=True).over(
        _preceding_blocks_window()
    )
    summaries = (
        lines.join(
            blocks.select("file", "split", col("last").alias("number")), "number"
        )
        .withColumn("entered_inside", coalesce(fixed, lit(False)) != flipped)
        .select("split", "block", "entered_inside", previous_record_id.alias("earlier"))
    )
    record_id = coalesce(state["record"], "earlier")
    # Materialized summaries have a known size, so Spark can broadcast them and avoid a shuffle.
    return (
        lines.join(materialize(summaries), "block")
        .select(
            "split", "number", "line", record_id.alias("record"), state.alias("state")
        )
        .select("*", "state.continues", "state.ends_inside")
    )


def _assemble_records(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Concatenate each properly closed multiline record into one ``line``; pass others through."""
    is_fragment = col("continues") | col("ends_inside")
    fragments = lines.filter(is_fragment)
    key = "record"
    is_within_limit = F.sum(octet_length("line") + 1) <= MAX_RECORD_BYTES
    record_status = fragments.groupBy(key).agg(
        (is_within_limit & ~bool_and("ends_inside")).alias("is_closed")
    )
    unclosed = materialize(record_status.filter("NOT is_closed"))

    sorted_lines = sort_array(collect_list(struct("split", "number", "line")))
    grouped = (
        fragments.join(unclosed, key, "left_anti")
        .repartition(num_partitions, key)
        .groupBy(key)
    )
    single_lines = union_all(
        [lines.filter(~is_fragment), fragments.join(unclosed, key, "left_semi")]
    )
    return union_all(
        [
            grouped.agg(array_join(sorted_lines["line"], "\n").alias("line")).select(
                "line"
            ),
            single_lines.select("line"),
        ]
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw text of each ``record`` from a file or a folder of files, skipping headers.

    Every non-empty data line belongs to exactly one record.
    """
    # Materialize first: another scan could split the files and number the lines differently.
    lines = materialize(_add_quote_transitions(_read_lines(spark, path)))
    blocks = materialize(_summarize_blocks(lines))
    lines = _drop_header_lines(lines, blocks)
    (candidate_bytes,) = (
        blocks.filter("may_have_open_quote").agg(F.sum("bytes_to_trace")).first()
    )
    num_partitions = (candidate_bytes or 0) // _BYTES_PER_TASK + 1

    is_complete = ~col("opens") & (col("breaks") | ~col("may_have_open_quote"))
    needs_state = ~is_complete | col("number").isin(col("block"), col("last"))
    resolved = _assign_record_ids(
        materialize(
            _add_candidate_quote_states(lines.filter(needs_state), num_partitions)
        ),
        blocks,
    )
    records = union_all(
        [
            lines.filter(~needs_state).select("line"),
            _assemble_records(resolved, num_partitions),
        ]
    )
    text = left("line", length("line") - col("line").endswith("\r").cast("int"))
    return records.filter(~col("line").isin("", "\r")).select(text.alias("record"))


def _extract_fields(record: Column) -> Column:
    """Split a record into raw fields. An unclosed quote consumes the rest of the record."""
    return regexp_extract_all(
        concat(lit(","), record), lit(rf"(?s),({_FIELD_PATTERN}|.*)")
    )


def detect_corruption(
    record: Column, table: Table, fields: Column | None = None
) -> Column:
    """Return ``unclosed_quote``, ``too_few_fields``, ``too_many_fields``, or null if valid."""
    field_count_diff = size(
        _extract_fields(record) if fields is None else fields
    ) - len(table.fields)
    return (
        when(record.isNull(), None)
        .when(_ends_inside_quotes(record), "unclosed_quote")
        .when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
    )


def split_fields(records: DataFrame, table: Table) -> DataFrame:
    """Parse records into string columns; corrupt ones also keep their text in ``ragged_record``."""

    def parse_field(position: int) -> Column:
        field = get("fields", position)
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        text = when(
            field.rlike(rf'\A"{_QUOTED_CONTENT_PATTERN}"\z'), unquoted
        ).otherwise(field)
        return when(~field.isin("", '""'), text)

    record = col("record")
    is_corrupt = detect_corruption(record, table, col("fields")).isNotNull()
    return records.withColumn("fields", _extract_fields(record)).select(
        *[
            parse_field(position).alias(name)
            for position, name in enumerate(table.columns)
        ],
        when(is_corrupt, record).alias(CORRUPT_RECORD_COLUMN),
    )
