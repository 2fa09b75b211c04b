"""Staging area for loads, and the idempotency check that prevents loading an export twice."""

import logging
from collections.abc import Mapping
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.types import StructType

from tillbook.schema import EXPORT_NAME_COLUMN
from tillbook.sources.files import FileSystem, escape_glob
from tillbook.sources.store import Store
from tillbook.sources.tables import find_existing_tables, open_tables

log = logging.getLogger(__name__)


def is_already_loaded(spark: SparkSession, target: str) -> bool:
    """Return whether any of the six tables in ``target`` is non-empty, logging a warning if so."""
    tables = open_tables(spark, target)
    for table in find_existing_tables(spark, target):
        if not tables[table].isEmpty():
            log.warning(
                "Skipping the load into %s: %s already holds rows", target, table.name
            )
            return True
    return False


class Staging:
    """A hidden folder where shared Spark jobs stage data for multiple exports.

    ``targets`` maps export names to paths. The folder is created next to the targets, on the same
    file system, so publishing moves files instead of rewriting them and targets never contain
    staging data. Exports are identified by index because their names may not be valid folder names.
    """

    def __init__(self, spark: SparkSession, targets: Mapping[str, str]):
        self._spark = spark
        self._targets = targets
        self.exports = list(targets)
        first_target = targets[self.exports[0]]
        fs = FileSystem(spark, first_target)
        self._folder = fs.work_folder(dirname(fs.absolute(first_target)), "_staging")

    def numbered(self, df: DataFrame) -> DataFrame:
        """Filter to the staged exports and replace each name with its index in ``exports``."""
        index = array_position(lit(self.exports), col(EXPORT_NAME_COLUMN)) - 1
        return df.withColumn(EXPORT_NAME_COLUMN, index.cast("int")).filter(
            col(EXPORT_NAME_COLUMN) >= 0
        )

    def write(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` as Parquet to the subfolder ``name`` and read it back."""
        path = f"{self._folder.path}/{name}"
        df.write.partitionBy(*partition_by).parquet(path)
        return self._spark.read.schema(df.schema).parquet(escape_glob(path))

    def publish(
        self,
        export_name: str,
        schemas: Mapping[str, StructType],
        subpartition: str = "",
        append: bool = False,
    ) -> None:
        """Move an export's partition of each table into its target and commit them atomically.

        The export must be the first partition column; ``subpartition`` selects a nested partition.
        If ``append`` is true, the rows are appended to the target's existing data.
        """
        partition_path = (
            f"{EXPORT_NAME_COLUMN}={self.exports.index(export_name)}/{subpartition}"
        )
        with Store(self._spark, self._targets[export_name]).change() as change:
            for name, schema in schemas.items():
                change.adopt(
                    name, schema, self._folder, f"{name}/{partition_path}", append
                )

    def close(self) -> None:
        """Remove the staging folder, including any unpublished data."""
        self._folder.remove()
