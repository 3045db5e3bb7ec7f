"""Streaming sources and sinks for text records. All topic types are read as (seq, arrived_at, value)."""

import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from reelrank.layouts import STREAM_SCHEMA
from reelrank.sources.folders import Folder

MIN_RECORDS_PER_FILE = 10_000
MAX_RECORDS_PER_FILE = 1_000_000


def to_utc_sql(timestamp_expr: str) -> str:
    """Return a SQL expression that converts a timestamp to TIMESTAMP_NTZ in UTC."""
    return f"timestamp_ntz '1970-01-01 00:00:00' + unix_micros({timestamp_expr}) * INTERVAL '0.000001' SECOND"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that overrides Spark's default of skipping files a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "365000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def get_batch_label(spark: SparkSession, batch_id: int) -> str:
    """Return a label for the current micro-batch that is stable across retries but changes with a new checkpoint."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by an append-only directory of Parquet files, optionally in subdirectories."""

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Stream the records, processing files in order of modification time."""
        reader = create_file_stream_reader(spark, self.files_per_batch)
        return reader.schema(STREAM_SCHEMA).parquet(self.path, recursiveFileLookup=True)

    def stored(self, spark: SparkSession, schema: str = STREAM_SCHEMA) -> DataFrame:
        """Read all records written so far as a batch DataFrame."""
        return spark.read.schema(schema).parquet(self.path, recursiveFileLookup=True)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each record exactly once, preserving all columns."""
        return records.writeStream.format("parquet").option("path", self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through Spark's Kafka connector.

    `seq` combines the offset and partition. It is unique, and increases per user if the topic is keyed by user.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's messages as text records."""
        reader = spark.readStream.format("kafka").options(
            **self._connection(), subscribe=self.name
        )
        return self.to_records(reader.load())

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer for (msg_key, value). Delivery is at-least-once, so failures can cause duplicates."""
        messages = records.selectExpr("msg_key AS key", "value")
        return messages.writeStream.format("kafka").options(
            **self._connection(), topic=self.name
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert Kafka connector rows to (seq, arrived_at, value) records."""
        return messages.selectExpr(
            "shiftleft(offset, 16) + partition AS seq",
            f"{to_utc_sql('timestamp')} AS arrived_at",
            "string(value) AS value",
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Topic = FolderTopic | KafkaTopic


def replay_archive(archive: DataFrame, path: str, min_batches: int) -> FolderTopic:
    """Append any missing archived records to the topic at `path`, to be replayed in arrival order.

    The replay takes at least `min_batches` micro-batches, or more if a batch would exceed one file per core. A stopped
    job can resume from the topic, and records added to the archive later extend it.
    """
    spark = archive.sparkSession
    folder = Folder(archive.sparkSession, path)
    segments = [name for name in folder.names() if name.startswith("segment-")]
    new_records = (
        archive.subtract(FolderTopic(path).stored(spark)) if segments else archive
    )
    num_records = new_records.count()
    files_per_batch = max(
        1,
        min(
            spark.sparkContext.defaultParallelism,
            num_records // min_batches // MIN_RECORDS_PER_FILE,
        ),
    )
    if num_records or not segments:
        num_files = max(
            min_batches * files_per_batch, ceil(num_records / MAX_RECORDS_PER_FILE)
        )
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        new_records.repartitionByRange(num_files, "seq").write.parquet(
            f"{path}/{staging_dir}"
        )
        base_mtime_ms = time.time_ns() // 1_000_000 - num_files
        for name in folder.names(staging_dir):
            if name.startswith("part-"):
                folder.set_modified(
                    f"{staging_dir}/{name}", base_mtime_ms + int(name.split("-")[1])
                )
        folder.rename(staging_dir, f"segment-{len(segments):06d}")
    return FolderTopic(path, files_per_batch)
