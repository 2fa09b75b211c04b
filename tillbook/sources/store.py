"""A versioned Parquet store with atomic multi-table commits.

Each change writes to its own folder and then commits a numbered manifest that lists the folders of
all tables. Readers use the latest manifest, so a failed job exposes no partial writes, a rerun
needs no cleanup, and running queries keep their files::

    <root>/_versions/0000000002.json
    <root>/v1-<id>/<table>/part-....parquet
    <root>/v2-<id>/<table>/part-....parquet

Upserts are merge-on-read: only changed rows are written, as a new part that overrides older parts.
A manifest also holds job metadata (``notes``), such as which batches have been applied.
A store supports one writer at a time.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import col, desc, isnull, lag, lit, rank, row_number
from pyspark.sql.types import LongType, StructType

from tillbook.frames import union_all
from tillbook.functions.rules import any_of
from tillbook.joins import prune_by_id_ranges, will_be_broadcast
from tillbook.session import run_concurrently
from tillbook.sources.files import FileSystem, WorkFolder, escape_glob

# This many recent parts of similar size are compacted into one. That keeps both the number of parts
# and the write amplification logarithmic in the size of the table.
PARTS_PER_COMPACTION = 8

_METADATA_KEY = "_notes"
_VERSION_FOLDER = re.compile(r"v[0-9]+-[0-9a-f]{32}")


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's manifest entry. ``parts`` maps its folders, oldest first, to sizes in bytes."""

    schema: dict
    key: list[str]
    parts: dict[str, int]


class Store:
    """A snapshot of the tables published under ``root``, taken when this object is created."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = FileSystem(spark, root)
        self.version = self._latest_version()
        self._entries: dict[str, _ManifestEntry] = {}
        self.notes: dict[str, Any] = {}
        if self.version:
            manifest = json.loads(self._files.read_text(self._manifest(self.version)))
            self.notes = manifest.pop(_METADATA_KEY, {})
            self._entries = {
                name: _ManifestEntry(**entry) for name, entry in manifest.items()
            }

    @property
    def names(self) -> list[str]:
        return sorted(self._entries)

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        return self._current(self._entry(name))

    def size(self, name: str) -> int:
        """Return the number of bytes that a full table scan would read."""
        return sum(self._entry(name).parts.values())

    def locations(self, name: str) -> list[str]:
        """Return the Parquet folders that hold a table's rows, for external readers."""
        entry = self._entry(name)
        if entry.key and len(entry.parts) > 1:
            raise ValueError(
                f"The folders of {name!r} also hold rows that were replaced"
            )
        non_empty_parts = (part for part, size in entry.parts.items() if size)
        return [self._files.absolute(f"{self.root}/{part}") for part in non_empty_parts]

    def lookup(self, name: str, batch_df: DataFrame, exact: bool = True) -> DataFrame:
        """Return the current rows of an upserted table whose key occurs in ``batch_df``.

        If ``exact`` is false, other current rows may be included when filtering needs a shuffle.
        """
        entry = self._entry(name)
        history = self._history(entry, list(entry.parts))
        if _key_starts_with_id(history, entry.key):
            history = prune_by_id_ranges(history, batch_df, entry.key[0])
        keys = batch_df.select(*entry.key)
        if exact or will_be_broadcast(keys):
            history = history.join(keys, entry.key, "left_semi")
        return _get_latest_records(history, entry.key, len(entry.parts))

    def change(self) -> "Change":
        """Begin a transaction. Use it in a ``with`` block, which commits it or rolls it back."""
        return Change(self)

    def superseded_folders(self) -> list[str]:
        """List folders this version does not reference, for a retention job to remove when idle."""
        referenced = {
            part.split("/")[0]
            for entry in self._entries.values()
            for part in entry.parts
        }
        folders = (
            self._files.subfolders(self.root) if self._files.exists(self.root) else []
        )
        version_folders = filter(_VERSION_FOLDER.fullmatch, folders)
        return [
            f"{self.root}/{folder}"
            for folder in version_folders
            if folder not in referenced
        ]

    def _entry(self, name: str) -> _ManifestEntry:
        if name not in self._entries:
            raise LookupError(f"No table {name!r} is published under {self.root}")
        return self._entries[name]

    def _manifest(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _latest_version(self) -> int:
        """Binary search for the latest version. Versions are contiguous, so no listing is needed."""
        low, high = 0, 1
        while self._files.exists(self._manifest(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(self._manifest(mid)):
                low = mid
            else:
                high = mid
        return low

    def _scan(self, entry: _ManifestEntry, parts: Sequence[str]) -> DataFrame:
        paths = [escape_glob(f"{self.root}/{part}") for part in parts]
        return self.spark.read.schema(StructType.fromJson(entry.schema)).parquet(*paths)

    def _history(self, entry: _ManifestEntry, parts: Sequence[str]) -> DataFrame:
        return union_all(
            self._scan(entry, [part]).withColumn("_part", lit(index))
            for index, part in enumerate(parts)
        )

    def _current(self, entry: _ManifestEntry) -> DataFrame:
        if not entry.key or len(entry.parts) == 1:
            return self._scan(entry, list(entry.parts))
        base, *deltas = entry.parts
        if len(deltas) > 1 and entry.parts[base] <= sum(
            entry.parts[part] for part in deltas
        ):
            return _merge_parts_single_scan(
                self._history(entry, list(entry.parts)), entry.key
            )
        # The base part holds most rows; an anti join avoids shuffling it if few rows changed.
        changed = self._history(entry, deltas)
        unchanged = self._scan(entry, [base]).join(changed, entry.key, "left_anti")
        return _get_latest_records(changed, entry.key, len(deltas)).unionByName(
            unchanged
        )


class Change:
    """A transaction that creates a store's next version. Tables it does not write are unchanged."""

    def __init__(self, store: Store):
        self.store = store
        self._files = store._files
        self._entries = dict(store._entries)
        self.notes = dict(store.notes)
        self._folder = self._files.work_folder(store.root, f"v{store.version + 1}")

    def read(self, name: str) -> DataFrame:
        """Return the rows of a table, including this transaction's uncommitted writes."""
        return self.store._current(self._entries[name])

    def write(
        self,
        tables: Mapping[str, DataFrame],
        options: Mapping[str, str | int] | None = None,
    ) -> dict[str, DataFrame]:
        """Create or replace tables concurrently, and return them as written.

        ``options`` are passed to Spark's Parquet writer.
        """

        def write_table(name: str) -> _ManifestEntry:
            part = self._write_part(name, tables[name], **(options or {}))
            return _ManifestEntry(tables[name].schema.jsonValue(), [], part)

        new_entries = dict(
            zip(tables, run_concurrently(self.store.spark, write_table, tables))
        )
        self._entries |= new_entries
        return {name: self.store._current(entry) for name, entry in new_entries.items()}

    def adopt(
        self,
        name: str,
        schema: StructType,
        staging_folder: WorkFolder,
        subfolder: str,
        append: bool,
    ) -> None:
        """Overwrite or append to a table by moving in Parquet files staged by this run."""
        staged_path = f"{staging_folder.path}/{subfolder}"
        part_path = f"{self._folder.path}/{name}"
        if self._files.exists(staged_path):
            self._files.move(staged_path, part_path)
        else:
            self._files.make_folder(part_path)
        existing_parts = (
            self._entries[name].parts if append and name in self._entries else {}
        )
        entry = _ManifestEntry(
            schema.jsonValue(), [], existing_parts | self._describe_part(name)
        )
        self._entries[name] = self._folded(name, entry)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table without a key, and return them as written."""
        return self.upsert(name, rows, key=[])

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Insert or replace rows, which must be unique by ``key``, and return them as written."""
        entry = self._entries.get(name) or _ManifestEntry(
            rows.schema.jsonValue(), list(key), {}
        )
        part = self._write_part(name, _partition_by_id_range(rows, key))
        self._entries[name] = self._folded(
            name, replace(entry, parts=entry.parts | part)
        )
        return self.store._scan(entry, list(part))

    def __enter__(self) -> "Change":
        return self

    def __exit__(self, exc_type, *_exc_info) -> None:
        if exc_type:
            self._folder.remove()
            return
        manifest = {name: asdict(entry) for name, entry in self._entries.items()}
        temp_path = f"{self._folder.path}/_manifest.json"
        self._files.write_text(
            temp_path, json.dumps(manifest | {_METADATA_KEY: self.notes})
        )
        self._files.move(temp_path, self.store._manifest(self.store.version + 1))

    def _write_part(
        self, folder: str, rows: DataFrame, **options: str | int
    ) -> dict[str, int]:
        rows.write.options(**options).parquet(f"{self._folder.path}/{folder}")
        return self._describe_part(folder)

    def _describe_part(self, folder: str) -> dict[str, int]:
        return {
            f"{self._folder.name}/{folder}": self._files.size(
                f"{self._folder.path}/{folder}"
            )
        }

    def _folded(self, name: str, entry: _ManifestEntry) -> _ManifestEntry:
        """Compact the newest parts into one once they reach the compaction threshold."""
        parts = list(entry.parts.items())
        start = len(parts) - 1
        while start and parts[start - 1][1] <= 2 * sum(
            size for _, size in parts[start:]
        ):
            start -= 1
        if len(parts) - start < PARTS_PER_COMPACTION:
            return entry
        rows = self.store._current(replace(entry, parts=dict(parts[start:])))
        rows = _partition_by_id_range(rows, entry.key)
        return replace(
            entry, parts=dict(parts[:start]) | self._write_part(f"{name}-folded", rows)
        )


def _key_starts_with_id(rows: DataFrame, key: Sequence[str]) -> bool:
    return bool(key) and isinstance(rows.schema[key[0]].dataType, LongType)


def _partition_by_id_range(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition rows keyed by an id, so that batch lookups can skip most files."""
    return rows.orderBy(*key) if _key_starts_with_id(rows, key) else rows


def _latest_first_window(key: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key).orderBy(desc("_part"))


def _get_latest_records(
    history: DataFrame, key: Sequence[str], num_parts: int
) -> DataFrame:
    """Return the latest row for each key across parts. Keys must be unique within each part."""
    if num_parts == 1:
        return history.drop("_part")
    # With row_number, Spark would also sort each part before the shuffle without dropping any rows.
    newer_part = lag("_part").over(_latest_first_window(key))
    return (
        history.withColumn("_newer", newer_part)
        .filter("_newer IS NULL")
        .drop("_newer", "_part")
    )


def _merge_parts_single_scan(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the current rows with one scan per part, for when most rows need a shuffle anyway.

    As in an anti join, a row of the oldest part is kept unless a newer part has an equal key.
    """
    is_latest = row_number().over(_latest_first_window(key)) == 1
    is_unmatched = (rank().over(_latest_first_window(key)) == 1) | any_of(
        map(isnull, key)
    )
    is_current = is_latest | ((col("_part") == 0) & is_unmatched)
    return (
        history.withColumn("_stays", is_current)
        .filter("_stays")
        .drop("_stays", "_part")
    )


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> Store:
    """Write ``tables`` as the next version of the store at ``root``, and return that version."""
    with Store(spark, root).change() as change:
        change.write(tables)
    return Store(spark, root)
