"""Read and write a corpus as a single stream of token ids ordered by ``doc_id``::

    <path>/shards/0000000-000000.repair     compressed shards, ordered by file name
    <path>/index/                           Parquet: each file's document range and stream offset

The texts are range-partitioned by id in a single shuffle. Each task then encodes and compresses its
partition one shard at a time. The index is written last, so a directory without one is incomplete.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from tillbook.llm.common.binary_files import write_binary_files
from tillbook.llm.common.lookups import prepare_lookup_table
from tillbook.llm.common.ragged import to_binary_array, lengths_to_offsets
from tillbook.llm.common.tasks import (
    MAX_BATCH_BYTES,
    Columns,
    rows_to_column_batches,
    map_batches,
    split_batches,
)
from tillbook.llm.tokens.encoding import Encoder
from tillbook.llm.tokens.grammar import Grammar
from tillbook.llm.tokens.shard import Shard, read_shards
from tillbook.sources.files import escape_glob

_DOCUMENTS_PER_READ = 128


def _encode_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[Shard]:
    """Encode ``(doc_id, text)`` rows, emitting a shard once it has at least ``shard_tokens``."""
    doc_ids, documents, n_tokens = [], [], 0

    def build_shard() -> Shard:
        offsets = lengths_to_offsets([len(document) for document in documents])
        return Shard(doc_ids, offsets, Grammar.compress(np.concatenate(documents)))

    for batch in split_batches(batches, 2 * MAX_BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            doc_ids.append(doc_id)
            documents.append(ids[start:end])
            n_tokens += end - start
            if n_tokens >= shard_tokens:
                yield build_shard()
                doc_ids, documents, n_tokens = [], [], 0
    if doc_ids:
        yield build_shard()


def _files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(escape_glob(f"{path}/shards"))
    return files.select(col("_metadata.file_name").alias("file"), "content")


def _parse_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, list[Shard]]]:
    """Yield each file's metadata columns and the shards parsed from its ``content``."""
    for batch in batches:
        for row, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            yield row, list(read_shards(memoryview(content.as_buffer())))


def _describe_files(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    return rows_to_column_batches(
        (
            row["file"],
            shards[0].doc_ids[0],
            shards[-1].doc_ids[-1],
            sum(len(shard.doc_ids) for shard in shards),
            sum(shard.n_tokens for shard in shards),
        )
        for row, shards in _parse_files(batches)
    )


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    shard_tokens: int = 2**21,
    shards_per_file: int = 16,
) -> None:
    """Encode ``(doc_id, text)``, append ``end_id`` to each document and write to a new directory.

    ``by_word`` enables faster per-word encoding for compatible tokenizers; see :class:`Encoder`.

    A null or empty text encodes to just ``end_id``. Documents are never split, so a shard can
    exceed ``shard_tokens``. Null ids sort first, and rows with the same id are ordered by text.
    """
    spark = documents.sparkSession
    encoder = spark.sparkContext.broadcast(Encoder(tokenizer_path, by_word))

    def compress_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _encode_shards(batches, encoder.value, end_id, shard_tokens):
            yield [[shard.to_bytes()]]

    sorted_df = (
        documents.select(col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("text", make_valid_utf8("text"))
    )
    chunks = map_batches(sorted_df, compress_partition, "chunk binary")
    write_binary_files(chunks, f"{path}/shards", ".repair", shards_per_file)

    schema = "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
    # An unpartitioned window is safe here because there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    index = map_batches(_files(spark, path), _describe_files, schema).withColumn(
        "start", start
    )
    index.write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file, first_doc_id, last_doc_id, n_documents, n_tokens, start)`` for each file."""
    return spark.read.parquet(escape_glob(f"{path}/index"))


def _decode_documents(
    shard: Shard, shard_offset: int, start_doc: int, stop_doc: int
) -> Iterator[Columns]:
    """Decompress the shard's documents at indices ``[start_doc, stop_doc)`` in batches."""
    for batch_start in range(start_doc, stop_doc, _DOCUMENTS_PER_READ):
        batch_end = min(batch_start + _DOCUMENTS_PER_READ, stop_doc)
        offsets = shard.offsets[batch_start : batch_end + 1]
        ids = to_binary_array(
            shard.grammar.extract(offsets[0], offsets[-1]), offsets - offsets[0]
        )
        yield [
            shard.doc_ids[batch_start:batch_end],
            shard_offset + offsets[:-1],
            np.diff(offsets),
            ids,
        ]


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read documents as ``(doc_id, start, n_tokens, token_ids)``, optionally for a token range.

    The ``start`` column is the document's token offset in the stream, and ``token_ids`` holds
    little-endian uint32 values. Only documents that overlap ``[start, stop)`` are decompressed.
    """

    def decompress_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row, shards in _parse_files(batches):
            shard_offset = row["start"]
            for shard in shards:
                start_doc = np.searchsorted(
                    shard.offsets[1:], start - shard_offset, "right"
                )
                stop_doc = np.searchsorted(shard.offsets[:-1], stop - shard_offset)
                yield from _decode_documents(shard, shard_offset, start_doc, stop_doc)
                shard_offset += shard.n_tokens

    overlaps_range = (col("start") < stop) & (col("start") + col("n_tokens") > start)
    file_offsets = prepare_lookup_table(
        read_index(spark, path).filter(overlaps_range).select("file", "start")
    )
    # Filter on file name so that Spark prunes files without opening them.
    first_file, last_file = file_offsets.agg(F.min("file"), F.max("file")).first()
    files = _files(spark, path).filter(col("file").between(first_file, last_file))
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return map_batches(files.join(file_offsets, "file"), decompress_partition, schema)
