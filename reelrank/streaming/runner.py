"""Shared infrastructure for streaming jobs: topics, checkpoints, triggers and counters."""

import json
import logging
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelrank.layouts import Layout
from reelrank.operators.joins import IDS_PER_LIST, KeyFilter
from reelrank.operators.records import EVENT_RECORD, filter_valid_records, parse_records
from reelrank.session import cached, configured, create_literal_table
from reelrank.sources.folders import Folder
from reelrank.sources.log_files import LogFiles
from reelrank.sources.store import Location, Store, open_stores
from reelrank.sources.tables import ConnectorTable, conform_to_layout
from reelrank.sources.topics import FolderTopic, Topic, get_batch_label, replay_archive

log = logging.getLogger(__name__)

_POLL_SECONDS = 1
_MAX_ATTEMPTS = 3
_MISSING_FILE_ERRORS = ("FILE_NOT_EXIST", "PATH_NOT_FOUND")
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamSettings:
    """Source and trigger settings for a streaming job.

    Attributes:
        topics: Live topics by name ("app_log", "rating_feed"). Other topics are replayed from their archives.
        interval: The trigger interval, such as "2 seconds". If set, the job consumes live topics until it is
            stopped. If unset, or if it only reads archives, the job ends once it has caught up.
        replay_batches: The minimum number of micro-batches to split an archive into.
    """

    topics: Mapping[str, Topic | LogFiles] = field(default_factory=dict)
    interval: str | None = None
    replay_batches: int = 3


class StreamJob:
    """A single run of a streaming job. Its checkpoint is kept in the output store, alongside the tables it tracks."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: Location,
        out_dir: Location | None,
        settings: StreamSettings,
    ):
        self.name = name
        self.spark = spark
        self.settings = settings
        self.data, self.out = open_stores(spark, data_dir, out_dir)
        self.folder = _get_job_dir(self.out, name)
        self._shippers: dict[str, DataStreamWriter] = {}

    def records(self, topic: Layout) -> DataFrame:
        """Read a topic as a stream of (seq, arrived_at, value)."""
        live_source = self.settings.topics.get(topic.name)
        if isinstance(live_source, LogFiles):
            shipped_topic = self.shipped(topic)
            self._shippers[f"shipping/{topic.name}"] = live_source.shipper(
                self.spark, shipped_topic.path
            )
            return shipped_topic.read(self.spark)
        return (
            live_source.read(self.spark)
            if live_source
            else self.replayed(topic, self.data.read(topic))
        )

    def shipped(self, topic: Layout) -> FolderTopic:
        """Return the folder topic that log lines are shipped to when `topic` is configured as `LogFiles`."""
        return FolderTopic(f"{self.folder}/{topic.name}")

    def replayed(self, topic: Layout, archive: DataFrame) -> DataFrame:
        """Replay archived records as a stream. Records not seen by an earlier run come last."""
        return replay_archive(
            archive, f"{self.folder}/replay/{topic.name}", self.settings.replay_batches
        ).read(self.spark)

    def look_up(
        self, tables: Store, layout: Layout, copy_layout: Layout, key_filter: KeyFilter
    ) -> DataFrame:
        """Read the current rows matching `key_filter` from an externally maintained table.

        Plain files are not laid out for key lookups, so a deduplicated copy is rebuilt whenever they change.
        """
        source = tables.source(layout)
        if isinstance(source, ConnectorTable):
            return key_filter(source.read())
        if not (source.layout.state and source.layout.lookup[:1] == (key_filter.key,)):
            source = self.out.derived(
                copy_layout,
                source.version(),
                lambda: conform_to_layout(tables.read(layout), copy_layout).distinct(),
            )
        return source.read(key_filter)

    def for_each_batch(
        self,
        df: DataFrame,
        batch_fn: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> None:
        """Run the stream, calling `batch_fn` with each micro-batch and a label that is stable across retries."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                # A full scan commits the stream's state and counters, even if `batch_fn` skips an already applied batch.
                batch.count()
                _retry_on_table_reload(
                    partial(batch_fn, batch, get_batch_label(self.spark, batch_id))
                )
            self.out.maintain()

        self.run(df.writeStream.outputMode(mode).foreachBatch(process_batch))

    def to_files(self, df: DataFrame, name: str) -> DataFrame:
        """Write the stream to a folder in the output store with exactly-once semantics and return its rows."""
        path = f"{self.out.root}/{name}.parquet"
        self.run(FolderTopic(path).writer(df))
        return self.spark.read.schema(df.schema).parquet(path)

    def run(self, writer: DataStreamWriter) -> None:
        """Start the query and await termination, saving the counters of each micro-batch."""
        interval = self.settings.interval
        run_until_stopped = bool(interval and self.settings.topics)
        with configured(
            self.spark, _get_stream_defaults(self.spark)
        ), ExitStack() as stack:
            queries = []
            for checkpoint, sink in {**self._shippers, "checkpoint": writer}.items():
                sink = (
                    sink.trigger(processingTime=interval)
                    if interval
                    else sink.trigger(availableNow=True)
                )
                queries.append(
                    query := sink.option(
                        "checkpointLocation", f"{self.folder}/{checkpoint}"
                    ).start()
                )
                stack.callback(query.stop)
                if not run_until_stopped and checkpoint in self._shippers:
                    queries.pop().awaitTermination()
            saved_batch_id = -1
            try:
                while not any(q.awaitTermination(_POLL_SECONDS) for q in queries):
                    saved_batch_id = self._save_counters(query, saved_batch_id)
                    if not run_until_stopped and interval and _has_caught_up(query):
                        break
            finally:
                stack.close()
                self._save_counters(query, saved_batch_id)

    def _save_counters(self, query: StreamingQuery, saved_batch_id: int) -> int:
        folder = Folder(self.spark, f"{self.folder}/counters")
        last_progress = query.lastProgress
        for progress in (
            query.recentProgress
            if last_progress and last_progress.batchId > saved_batch_id
            else ()
        ):
            if progress.batchId > saved_batch_id and progress.numInputRows:
                saved_batch_id = progress.batchId
                counts = {
                    name: n
                    for row in progress.observedMetrics.values()
                    for name, n in row.asDict().items()
                }
                log.info("%s, batch %d: %s", self.name, saved_batch_id, counts)
                folder.write(
                    f"{saved_batch_id}.json",
                    json.dumps({"batch": saved_batch_id, "counts": counts}),
                )
        return saved_batch_id


def read_counters(store: Store, job_name: str) -> DataFrame:
    """Read a job's counters, such as its malformed record count, as (batch, counter, n)."""
    spark = store.spark
    schema = "batch bigint, counts map<string, bigint>"
    folder = Folder(spark, f"{_get_job_dir(store, job_name)}/counters")
    counters = (
        spark.read.json(folder.path, schema)
        if folder.has()
        else create_literal_table(spark, [], schema)
    )
    return counters.selectExpr("batch", "explode(counts) AS (counter, n)")


def observe_counts(df: DataFrame, **conditions: str) -> DataFrame:
    """Attach observed metrics that count the rows matching each named SQL condition per micro-batch."""
    metrics = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    return df.observe("_".join(conditions), *metrics)


def parse_event_stream(records: DataFrame) -> DataFrame:
    """Parse a stream of rating records. Malformed records are counted and retained with their failure reason."""
    return observe_counts(
        parse_records(records, EVENT_RECORD),
        events="reason IS NULL",
        malformed="reason IS NOT NULL",
    )


def get_valid_events(records: DataFrame) -> DataFrame:
    """Return the valid events in a stream of rating records. Malformed records are counted and dropped."""
    return filter_valid_records(parse_event_stream(records))


def _retry_on_table_reload(batch_fn: Callable[[], object]) -> None:
    """Run a batch, retrying if another job replaced a table mid-read. Batches are idempotent, so this is safe."""
    for attempts_left in reversed(range(_MAX_ATTEMPTS)):
        try:
            batch_fn()
            return
        except (PySparkException, Py4JJavaError) as error:
            if not (
                attempts_left
                and any(condition in str(error) for condition in _MISSING_FILE_ERRORS)
            ):
                raise
            log.warning("A table was replaced during a micro-batch, which starts again")


def _has_caught_up(query: StreamingQuery) -> bool:
    status = query.status
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]


def _get_job_dir(store: Store, job_name: str) -> str:
    return f"{store.root}/streams/{job_name}"


def _get_stream_defaults(spark: SparkSession) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        # Parquet skips pages by individual id for IN lists up to this length, and only by min/max for longer ones.
        "spark.sql.parquet.pushdown.inFilterThreshold": str(IDS_PER_LIST),
    }
