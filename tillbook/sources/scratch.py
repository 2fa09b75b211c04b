"""Scratch storage for intermediate results that must survive executor loss.

Results are stored in the shared folder configured by ``spark.checkpoint.dir``.
"""

import re
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.files import FileSystem, WorkFolder, escape_glob

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch folder. Only local mode may fall back to the local disk."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_uri = Path(tempfile.gettempdir()).as_uri()
    local_folder = FileSystem(spark, temp_uri).work_folder(temp_uri, "tillbook")
    local_folder.remove_on_exit()
    sc.setCheckpointDir(local_folder.path)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> WorkFolder:
    """Create an empty shared folder that is removed at the end of a ``with`` block."""
    root = get_scratch_root(spark)
    return FileSystem(spark, root).work_folder(root, prefix)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is removed when the application exits."""
    folder = work_folder(spark, prefix)
    folder.remove_on_exit()
    return folder.path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, for loops and for reused results."""
    spark = df.sparkSession
    root = get_scratch_root(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir() or ""
    if not checkpoint_dir.startswith(FileSystem(spark, root).absolute(root)):
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table, in scratch storage by default, and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and has a known size,
    which Spark uses to decide whether to broadcast it in a join.
    """
    spark = df.sparkSession
    path = path or f"{create_scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
