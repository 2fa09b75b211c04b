"""Remove lines shared by many documents, using an index that supports inserts and deletes.

A line's key is a digest of the line after trimming whitespace and lowercasing ASCII letters.
The index is a store of three tables, which are updated together atomically:

``documents``  the line keys in each document, so that a document can be deleted by id
``counts``     the exact document frequency and the highest document id for each key
``filters``    a cuckoo filter of the common keys in each shard

The filters prune nearly all lines before any join, and the rest are checked against the counts. A
key is added to or removed from its filter only when its count crosses the threshold, so deletes are
always safe. Texts are never stored. Cleaning the original texts again after a delete restores the
lines that are no longer common, exactly as if the deleted documents had never been inserted.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    conv,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
)

from tillbook.frames import create_small_df
from tillbook.joins import fits_broadcast
from tillbook.llm.common.lookups import (
    lookup_join,
    sparse_lookup_join,
    prepare_lookup_table,
)
from tillbook.llm.common.ragged import run_offsets
from tillbook.llm.common.tasks import (
    Columns,
    with_arrow_columns,
    map_batches,
    split_batches,
)
from tillbook.llm.dedup.cuckoo import KEY_BYTES, CuckooFilter, ShardedFilters
from tillbook.sources.scratch import materialize, create_scratch_folder
from tillbook.sources.store import Change, Store

_PROBE_SALT_BUCKETS = 32


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds and sharding for line deduplication.

    A line is common if it has at least ``min_chars`` code points after normalization and appears in
    at least ``min_docs`` documents. Each shard's filter is built by a single task. The default
    shard count supports up to a few billion common lines.
    """

    min_chars: int = 40
    min_docs: int = 5
    shards: int = 512

    def key(self, line: bytes) -> bytes | None:
        normalized = line.strip().lower()
        if (
            len(normalized) < 4 * self.min_chars
            and len(normalized.decode(errors="replace")) < self.min_chars
        ):
            return None
        return sha256(normalized).digest()[:KEY_BYTES]

    @property
    def shard(self) -> Column:
        key_prefix = conv(F.hex(substring("key", 1, 4)), 16, 10).cast("long")
        return (key_prefix % self.shards).cast("int").alias("shard")


def _split_lines(texts: pa.Array) -> Iterator[list[bytes]]:
    return (
        (text or b"").split(b"\n") for text in texts.cast(pa.large_binary()).to_pylist()
    )


def _extract_line_keys(
    batches: Iterable[pa.RecordBatch], rule: LineDedupConfig
) -> Iterator[list[pa.Array]]:
    """Yield ``doc_id`` and ``key`` columns with one row per distinct line key in each text."""
    for chunk in split_batches(batches):
        keys_per_doc = [
            list(set(map(rule.key, lines)) - {None})
            for lines in _split_lines(chunk["text"])
        ]
        keys = pa.array(keys_per_doc, pa.list_(pa.binary()))
        yield [chunk["doc_id"].take(keys.value_parent_indices()), keys.flatten()]


def _select_with_doc_id(documents: DataFrame, *columns: str) -> DataFrame:
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return documents.select(doc_id, *columns).filter("doc_id IS NOT NULL")


def _counts(documents: DataFrame) -> DataFrame:
    """Aggregate ``(doc_id, keys)`` rows into ``(key, n_docs, keeper)``."""
    doc_keys = documents.select("doc_id", explode("keys").alias("key"))
    return doc_keys.groupBy("key").agg(
        count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
    )


def _build_filter(common: pa.Table) -> pa.Table:
    filter_bytes = CuckooFilter.holding(common["key"].combine_chunks()).to_bytes()
    return pa.table({"shard": common["shard"][:1], "filter": [filter_bytes]})


def _update_filter(crossings: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply key inserts and deletes to a shard's filter. A null filter means it must be rebuilt."""
    filter_bytes = None
    if len(stored):
        cuckoo_filter = CuckooFilter(stored["filter"][0].as_py())
        keys = crossings["key"].combine_chunks()
        is_insert = crossings["enters"].combine_chunks()
        cuckoo_filter.delete(keys.filter(pc.invert(is_insert)))
        filter_bytes = (
            cuckoo_filter.to_bytes()
            if cuckoo_filter.insert(keys.filter(is_insert))
            else None
        )
    return pa.table(
        {
            "shard": crossings["shard"][:1],
            "filter": pa.array([filter_bytes], pa.binary()),
        }
    )


class LineIndex:
    """A line index stored at ``path``. An existing index uses its saved config, not ``rule``."""

    def __init__(
        self, spark: SparkSession, path: str, rule: LineDedupConfig = LineDedupConfig()
    ):
        self._store = Store(spark, path)
        self.rule = (
            LineDedupConfig(*self._store.read("rule").first())
            if self._store.version
            else rule
        )

    def insert(self, documents: DataFrame) -> None:
        """Upsert ``(doc_id, text)`` rows into the index, replacing existing entries for those ids.

        The operation is idempotent. Rows with the same id are treated as one document, and rows
        with a null id are skipped.
        """
        rule = self.rule
        texts = _select_with_doc_id(documents, "text")
        doc_keys = map_batches(
            texts,
            lambda batches: _extract_line_keys(batches, rule),
            "doc_id long, key binary",
        )
        doc_keys = doc_keys.unionByName(
            texts.select("doc_id"), allowMissingColumns=True
        )
        self._replace(doc_keys.groupBy("doc_id").agg(collect_set("key").alias("keys")))

    def delete(self, documents: DataFrame) -> None:
        """Delete documents from the index by ``doc_id``. Unknown ids are ignored."""
        null_text = lit(None).cast("string").alias("text")
        self.insert(documents.select("doc_id", null_text))

    def common_lines(self) -> DataFrame:
        """Return ``(key, n_docs, keeper)`` per common line. Document ``keeper`` retains the line."""
        if not self._store.version:
            return create_small_df(
                self._store.spark, [], "key binary, n_docs long, keeper long"
            )
        return self._store.read("counts").filter(col("n_docs") >= self.rule.min_docs)

    def clean(self, documents: DataFrame) -> DataFrame:
        """Drop common lines from ``text`` and add ``n_lines`` (original count) and ``n_dropped``.

        The indexed document with the highest id keeps all its occurrences of a line. A null or
        empty text counts as one empty line and is returned as an empty string. Rows with the same
        id are each cleaned, and rows with a null id keep all their lines.
        """
        rule = self.rule

        def drop_lines(texts: pa.Array, keys_to_drop: pa.Array) -> Columns:
            rows = []
            for lines, keys in zip(_split_lines(texts), keys_to_drop.to_pylist()):
                keys = set(keys or ())
                kept_lines = (
                    [line for line in lines if rule.key(line) not in keys]
                    if keys
                    else lines
                )
                text = b"\n".join(kept_lines).decode(errors="replace")
                rows.append((text, len(lines), len(lines) - len(kept_lines)))
            return list(zip(*rows))

        candidates = materialize(self._suspects(_select_with_doc_id(documents, "text")))
        keys_to_drop = (
            lookup_join(candidates, self.common_lines(), "key", "inner", KEY_BYTES)
            .filter("doc_id != keeper")
            .groupBy("doc_id")
            .agg(collect_set("key").alias("keys"))
        )
        row_bytes = size("keys").cast("long") * (KEY_BYTES + 8)
        row_without_text = struct("*").withField("text", lit("")).alias("row")
        rows = documents.select("doc_id", "text", row_without_text)
        rows = sparse_lookup_join(rows, keys_to_drop, "doc_id", "left", row_bytes)
        added_schema = "text string, n_lines long, n_dropped long"
        cleaned = with_arrow_columns(
            rows, ["text", "keys"], drop_lines, added_schema, ["keys"]
        )
        row = col("row")
        for name in ("text", "n_lines", "n_dropped"):
            row = row.withField(name, col(name))
        return cleaned.select(row.alias("row")).select("row.*")

    def _suspects(self, texts: DataFrame) -> DataFrame:
        """Return ``(doc_id, key)`` filter matches: all common lines and a few false positives."""
        rule = self.rule
        spark = self._store.spark
        schema = "doc_id long, key binary"
        if not self._store.version:
            return create_small_df(spark, [], schema)
        filters = self._store.read("filters")
        num_shards, total_bytes = filters.agg(
            count("*"), F.sum(length("filter"))
        ).first()
        if not fits_broadcast(num_shards, total_bytes or 0):
            doc_keys = map_batches(
                texts, lambda batches: _extract_line_keys(batches, rule), schema
            )
            return self._probe_by_shard(doc_keys, filters)

        broadcast_filters = spark.sparkContext.broadcast(
            ShardedFilters(dict(filters.collect()), rule.shards)
        )

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for doc_ids, keys in _extract_line_keys(batches, rule):
                is_candidate = broadcast_filters.value.may_hold(keys)
                yield [doc_ids.filter(is_candidate), keys.filter(is_candidate)]

        return map_batches(texts, probe, schema)

    def _probe_by_shard(self, doc_keys: DataFrame, filters: DataFrame) -> DataFrame:
        """Probe filters that are too large to broadcast by co-partitioning them with the keys.

        Each shard is salted to avoid skew, since one line may appear in a large share of documents.
        The filter is replicated to every salt bucket and sorted first, so the keys can be streamed.
        """
        num_shards = self.rule.shards

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            current_filter = ShardedFilters({}, num_shards)
            for batch in batches:
                shard_offsets = run_offsets(batch["shard"].to_numpy())
                for rows in (
                    batch[start:end]
                    for start, end in zip(shard_offsets, shard_offsets[1:])
                ):
                    if filter_bytes := rows["filter"][0].as_py():
                        current_filter = ShardedFilters(
                            {rows["shard"][0].as_py(): filter_bytes}, num_shards
                        )
                    keys = rows.select(["doc_id", "key"]).drop_null()
                    yield keys.filter(current_filter.may_hold(keys["key"])).columns

        salt = pmod(F.hash("doc_id"), _PROBE_SALT_BUCKETS).alias("lane")
        all_salts = explode(sequence(lit(0), lit(_PROBE_SALT_BUCKETS - 1)))
        copartitioned = (
            doc_keys.select("doc_id", "key", self.rule.shard, salt)
            .unionByName(
                filters.withColumn("lane", all_salts), allowMissingColumns=True
            )
            .repartition("shard", "lane")
            .sortWithinPartitions("shard", isnull("filter"))
        )
        return map_batches(copartitioned, probe, "doc_id long, key binary")

    def _replace(self, batch: DataFrame) -> None:
        """Upsert ``(doc_id, keys)`` rows and update the counts and filters in one transaction."""
        store = self._store
        exists = self._store.version > 0
        with store.change() as txn:
            if not exists:
                schema = "min_chars int, min_docs int, shards int"
                txn.write(
                    {"rule": create_small_df(store.spark, [astuple(self.rule)], schema)}
                )
            batch = txn.upsert("documents", batch, ["doc_id"])
            counts = (
                materialize(self._recount(txn, batch)) if exists else _counts(batch)
            )
            txn.upsert("counts", counts.select("key", "n_docs", "keeper"), ["key"])
            filters = self._changed_filters(txn, counts) if exists else self._built(txn)
            txn.upsert("filters", materialize(filters), ["shard"])
        self._store = Store(store.spark, store.root)

    def _recount(self, txn: Change, batch: DataFrame) -> DataFrame:
        """Return ``(key, n_docs, keeper, n_before)`` for the batch's old and new keys."""
        added = _counts(batch).toDF("key", "n_added", "top_added")
        removed = _counts(self._store.lookup("documents", batch))
        removed = removed.toDF("key", "n_removed", "top_removed")
        deltas = materialize(added.join(removed, "key", "full"))
        previous_counts = self._store.lookup("counts", deltas).withColumnRenamed(
            "n_docs", "n_before"
        )
        counts = materialize(
            deltas.join(previous_counts, "key", "left")
            .fillna(0, ["n_before", "n_added", "n_removed"])
            .withColumn("n_docs", expr("n_before - n_removed + n_added"))
        )

        # Scan all documents for a new keeper only if the old one was removed and others remain.
        keeper_removed = col("keeper").eqNullSafe(col("top_removed"))
        needs_scan = keeper_removed & expr(
            "n_before > n_removed AND (top_added >= keeper) IS NOT TRUE"
        )
        keeper = greatest("top_added", when(~keeper_removed, col("keeper")))
        columns = ["key", "n_docs", "keeper", "n_before"]
        resolved = (
            counts.filter(~needs_scan).withColumn("keeper", keeper).select(columns)
        )
        unresolved = counts.filter(needs_scan).select("key", "n_docs", "n_before")
        if unresolved.isEmpty():
            return resolved
        doc_keys = txn.read("documents").select("doc_id", explode("keys").alias("key"))
        recomputed = (
            lookup_join(doc_keys, unresolved, "key", "inner", KEY_BYTES)
            .groupBy("key", "n_docs", "n_before")
            .agg(F.max("doc_id").alias("keeper"))
        )
        return resolved.unionByName(recomputed)

    def _built(self, txn: Change, shards: DataFrame | None = None) -> DataFrame:
        """Build filters from the exact counts for the given shards, or all shards by default."""
        common = txn.read("counts").filter(col("n_docs") >= self.rule.min_docs)
        keys = common.select(self.rule.shard, "key")
        keys = (
            keys
            if shards is None
            else keys.join(prepare_lookup_table(shards), "shard", "left_semi")
        )
        return keys.groupBy("shard").applyInArrow(
            _build_filter, "shard int, filter binary"
        )

    def _changed_filters(self, txn: Change, counts: DataFrame) -> DataFrame:
        """Return updated filters for shards where a key crossed ``min_docs`` in either direction."""
        is_common = col("n_docs") >= self.rule.min_docs
        crosses_threshold = is_common != (col("n_before") >= self.rule.min_docs)
        crossings = counts.filter(crosses_threshold).select(
            self.rule.shard, "key", is_common.alias("enters")
        )
        stored = self._store.lookup("filters", crossings.select("shard").distinct())
        updated = materialize(
            crossings.groupBy("shard")
            .cogroup(stored.groupBy("shard"))
            .applyInArrow(_update_filter, "shard int, filter binary")
        )
        rebuilt = self._built(txn, updated.filter(isnull("filter")).select("shard"))
        return updated.filter(isnotnull("filter")).unionByName(rebuilt)


def drop_common_lines(
    documents: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Drop the lines that are common across ``documents``, using a temporary index."""
    spark = documents.sparkSession
    index = LineIndex(spark, create_scratch_folder(spark, "lines"), rule)
    index.insert(documents)
    return index.clean(documents)
