"""Write binary files from executors to any file system that Spark supports.

Spark has no binary sink, but its text sink writes each value's bytes unchanged, followed by a line
separator. Using a zero byte as the separator lets it write any zero-terminated content, and Spark's
commit protocol excludes the output of failed or duplicate task attempts.
"""

import re
from posixpath import dirname

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, substring

from tillbook.session import run_concurrently
from tillbook.sources.files import FileSystem

_PART_FILE_PATTERN = re.compile(r"part-([0-9]+)-.*c([0-9]+)\.txt")


def write_binary_files(
    chunks_df: DataFrame, path: str, suffix: str, chunks_per_file: int = 0
) -> None:
    """Write the binary column ``chunk`` to a new folder. Every value must end in a zero byte.

    File names sort in row order. The folder is published atomically.
    """
    spark = chunks_df.sparkSession
    fs = FileSystem(spark, path)
    if fs.exists(path):
        raise FileExistsError(path)
    without_last_byte = substring("chunk", 1, length("chunk") - 1).cast("string")

    with fs.work_folder(dirname(fs.absolute(path)), "_writing") as work_dir:
        staging_path = f"{work_dir.path}/files"
        writer = chunks_df.select(without_last_byte).write.option(
            "maxRecordsPerFile", chunks_per_file
        )
        writer.text(staging_path, compression="none", lineSep="\0")

        def rename_part_file(name: str) -> None:
            partition_id, file_idx = map(
                int, _PART_FILE_PATTERN.fullmatch(name).groups()
            )
            fs.move(
                f"{staging_path}/{name}",
                f"{staging_path}/{partition_id:07d}-{file_idx:06d}{suffix}",
            )

        run_concurrently(spark, rename_part_file, fs.files(staging_path))
        fs.move(staging_path, path)
