"""Utilities for working with text files as DataFrames of lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    raise_error,
)

from reelrank.session import new_temp_path, materialize
from reelrank.sources.folders import Folder

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_SPLIT_COLUMNS = ["file", "split_start", "split_length"]


def read_lines(
    spark: SparkSession, paths: str | list[str], ending: str | None = "\n"
) -> DataFrame:
    """Read lines from files or directories into a `value` column. If `ending` is None, split on LF, CR or CRLF."""
    return spark.read.schema("value string").text(paths, lineSep=ending)


def with_line_positions(lines: DataFrame) -> DataFrame:
    """Add the source file, input split and a row ID that increases within the split to the output of `read_lines`."""
    spark = lines.sparkSession
    # Pin the minimum partition count so that scans produce identical splits even if executors are added or removed.
    spark.conf.set(
        _MIN_PARTITIONS_SETTING,
        spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism,
    )
    metadata_aliases = zip(
        ("file_path", "file_block_start", "file_block_length"), _SPLIT_COLUMNS
    )
    split_cols = [
        col(f"_metadata.{field}").alias(name) for field, name in metadata_aliases
    ]
    return lines.select("*", *split_cols, monotonically_increasing_id().alias("row_id"))


def with_line_numbers(lines: DataFrame, subset: DataFrame | None = None) -> DataFrame:
    """Add line numbers to the output of `with_line_positions`, or to a `subset` of it.

    Both numbers are 1-based: `line_no` runs across all files in name order, and `line_in_file` restarts in each file.
    The text is never materialized or shuffled: one scan counts the lines per split, and only those counts are sorted.
    """
    splits = lines.groupBy(_SPLIT_COLUMNS).agg(
        count("*").alias("n"), F.max("row_id").alias("last_id")
    )
    windows = {
        "line_no": Window.orderBy(_SPLIT_COLUMNS),
        "line_in_file": Window.partitionBy("file").orderBy("split_start"),
    }
    offsets = splits.withColumns(
        {
            name: F.sum("n").over(window) - col("last_id")
            for name, window in windows.items()
        }
    )
    # Safe to broadcast: one row per split is no larger than Spark's own task list for the scan.
    broadcast_offsets = broadcast(materialize(offsets.drop("n", "last_id")))
    joined = (lines if subset is None else subset).join(
        broadcast_offsets, _SPLIT_COLUMNS, "left"
    )
    file_changed_error = raise_error("A text file changed while it was read")
    line_numbers = {
        name: col("row_id") + coalesce(name, file_changed_error) for name in windows
    }
    return joined.withColumns(line_numbers).drop("row_id", *_SPLIT_COLUMNS[1:])


def unpack_lines(lines: DataFrame) -> str:
    """Restore an archived delivery to text files in a temp directory, deleted on application exit. Return its path."""
    folder = Folder(lines.sparkSession, new_temp_path(lines.sparkSession))
    lines.select("value").write.text(folder.path)
    folder.remove_at_exit()
    return folder.path
