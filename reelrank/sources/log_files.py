"""Ship rotated text logs to a folder topic, assigning an offset to each line."""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    nvl,
    regexp_extract,
    shiftleft,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from reelrank.layouts import STREAM_SCHEMA
from reelrank.sources.folders import Folder
from reelrank.sources.text_files import (
    with_line_numbers,
    with_line_positions,
    read_lines,
)
from reelrank.sources.topics import (
    get_batch_label,
    create_file_stream_reader,
    to_utc_sql,
)

SHIPPED_SCHEMA = f"{STREAM_SCHEMA}, day date, line_no bigint"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LINE_BITS = 44


@dataclass(frozen=True)
class LogFiles:
    """A folder to which text logs are moved when they are complete."""

    path: str

    def shipper(self, spark: SparkSession, target: str) -> DataStreamWriter:
        """Build a stream writer that appends each line to the `FolderTopic` at `target` exactly once.

        Records use `SHIPPED_SCHEMA`. `day` is the date in the file name (e.g. 2024-12-31) and `arrived_at` is the
        file's modification time. `seq` is unique and increases by day, then file, then line. Files in the same
        micro-batch are processed in name order, regardless of modification time.
        """
        topic = Folder(spark, target)
        topic.create()
        # Stream only the paths, so that each batch can read files of any size in parallel splits.
        files = (
            create_file_stream_reader(spark)
            .format("binaryFile")
            .load(self.path, schema=_BINARY_FILE_SCHEMA, recursiveFileLookup=True)
        )
        return files.select("path").writeStream.foreachBatch(
            partial(_ship_log_batch, topic)
        )


def _ship_log_batch(topic: Folder, files: DataFrame, batch_id: int) -> None:
    """Idempotently write a micro-batch as a segment named after the cumulative line count and the batch label."""
    spark = topic.spark
    batch_label = get_batch_label(topic.spark, batch_id)
    segments = [
        name.split("-", 2)[1:] for name in topic.names() if name.startswith("segment-")
    ]
    if any(batch_label == committed_label for _, committed_label in segments):
        return
    shipped_count = max((int(total) for total, _ in segments), default=0)
    paths = sorted({_escape_glob(path) for [path] in files.collect()})
    arrived_at = expr(f"{to_utc_sql('_metadata.file_modification_time')} AS arrived_at")
    lines_df = with_line_numbers(
        with_line_positions(
            read_lines(spark, paths, ending=None).select("value", arrived_at)
        )
    )
    day = regexp_extract("file", r"((?:19|2\d)\d\d-\d\d-\d\d)[^/]*$", 1).try_cast(
        "date"
    )
    day_base_offset = shiftleft(nvl(unix_date(day), lit(0)).cast("bigint"), _LINE_BITS)
    seq = (day_base_offset + shipped_count + col("line_no")).alias("seq")
    staging_dir = f"_draft-{uuid.uuid4().hex}"
    records_df = lines_df.select(
        seq,
        "arrived_at",
        "value",
        day.alias("day"),
        col("line_in_file").alias("line_no"),
    )
    records_df.write.parquet(f"{topic.path}/{staging_dir}")
    shipped_count += (
        spark.read.schema(SHIPPED_SCHEMA)
        .parquet(f"{topic.path}/{staging_dir}/*.parquet")
        .count()
    )
    topic.rename(staging_dir, f"segment-{shipped_count:015d}-{batch_label}")


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return "".join(
        f"\\{character}" if character in r"\*?[]{}" else character for character in path
    )
