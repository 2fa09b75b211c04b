"""Read storefront exports (six CSV files each) as strings, mapping fields to columns by position.

Files have one header line, comma delimiters, double-quote quoting (escaped by doubling) and CRLF or
LF line endings. Each CSV path may also be a folder of such files.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.frames import create_empty_df, union_all
from tillbook.schema import EXPORT_NAME_COLUMN, CORRUPT_RECORD_COLUMN, TABLES, Table
from tillbook.sources.files import FileSystem, escape_glob
from tillbook.sources.records import find_irregular_files, read_records, split_fields
from tillbook.sources.tables import Tables


@dataclass(frozen=True)
class Export:
    """A storefront export, with its source CSV folder and the target folder it is loaded into."""

    name: str
    source: str
    target: str


def find_exports(spark: SparkSession, source: str, target: str) -> list[Export]:
    """Find the export in ``source``, or else one per subfolder, each with a path in ``target``."""
    source, target = source.rstrip("/"), target.rstrip("/")
    if len(find_missing_files(spark, source)) < len(TABLES):
        return [Export(source.rpartition("/")[2], source, target)]
    fs = FileSystem(spark, source)
    export_names = fs.subfolders(source) if fs.exists(source) else []
    if not export_names:
        raise FileNotFoundError(f"No export found in {source}")
    return [
        Export(name, f"{source}/{name}", f"{target}/{name}") for name in export_names
    ]


def safe_folder_name(export_name: str) -> str:
    """Return the export name if it is safe on every file system, otherwise its SHA-256 digest."""
    if re.fullmatch(r"[a-z0-9][a-z0-9_-]{0,62}", export_name):
        return export_name
    return sha256(export_name.encode()).hexdigest()


def csv_path(source: str, table: Table) -> str:
    return f"{source}/{table.file_name}"


def find_missing_files(spark: SparkSession, source: str) -> list[str]:
    """Return the names of the expected CSV files that are missing from an export folder."""
    fs = FileSystem(spark, source)
    return [
        table.file_name for table in TABLES if not fs.exists(csv_path(source, table))
    ]


def _read_single_line_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV files that have exactly one record per non-empty line."""
    return (
        spark.read.schema(table.text_schema(CORRUPT_RECORD_COLUMN))
        # With column pruning enabled, the parser would not detect a wrong field count.
        .option("columnPruning", False)
        # This defaults to the NUL character, which would then be stripped from quoted fields.
        .option("charToEscapeQuoteEscaping", '"')
        .option("columnNameOfCorruptRecord", CORRUPT_RECORD_COLUMN)
        .csv(escape_glob(path), header=True, escape='"', mode="PERMISSIVE")
    )


def _find_irregular_paths(spark: SparkSession, paths: Sequence[str]) -> set[str]:
    uris = find_irregular_files(spark, paths).collect()
    file_paths = {FileSystem(spark, uri).absolute(unquote(uri)) for (uri,) in uris}
    irregular_paths = file_paths | set(map(dirname, file_paths))
    return {
        path
        for path in paths
        if irregular_paths and FileSystem(spark, path).absolute(path) in irregular_paths
    }


def read_exports(
    spark: SparkSession, sources: Mapping[str, str], tables: Sequence[Table] = TABLES
) -> Tables:
    """Read raw tables from ``sources`` (export name to folder), tagging each row with its export.

    Each record becomes a row of strings, and corrupt records are also kept in ``ragged_record``.
    All files are split across tasks. An initial scan detects files with multiline quoted fields,
    unclosed quotes or blank lines; these require a shuffle to reassemble their records.
    """
    if not sources:
        return Tables(
            lambda table: create_empty_df(
                spark, table.text_schema(CORRUPT_RECORD_COLUMN, EXPORT_NAME_COLUMN)
            )
        )
    paths = [csv_path(source, table) for source in sources.values() for table in tables]
    irregular_paths = _find_irregular_paths(spark, paths)

    def read_table(name: str, table: Table) -> DataFrame:
        path = csv_path(sources[name], table)
        if path in irregular_paths:
            return split_fields(read_records(spark, path), table).withColumn(
                EXPORT_NAME_COLUMN, lit(name)
            )
        return _read_single_line_csv(spark, path, table).withColumn(
            EXPORT_NAME_COLUMN, lit(name)
        )

    return Tables(lambda table: union_all(read_table(name, table) for name in sources))
