"""Jobs that filter, timestamp, parse and monitor the raw streams."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substring_index

from reelrank.functions.dates import (
    HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    epoch_seconds,
)
from reelrank.functions.text import RATING_MARKER, extract_payload
from reelrank.layouts import APP_LOG, RATING_FEED, state
from reelrank.operators.forwarding import match_first_forwarded
from reelrank.operators.records import EVENT_RECORD, extract_log_payloads, parse_records
from reelrank.sources.log_files import SHIPPED_SCHEMA, LogFiles
from reelrank.sources.store import Location, Store, open_store
from reelrank.sources.topics import FolderTopic, KafkaTopic
from reelrank.streaming.runner import (
    StreamJob,
    StreamSettings,
    observe_counts,
    get_valid_events,
    read_counters,
)

LOG_HEALTH = state(
    "log_health",
    "hour_start bigint, n_lines bigint, n_marked bigint, n_empty bigint, n_malformed bigint, n_events bigint, "
    "n_late bigint",
    "hour_start",
)
# Records arrive roughly ordered by `at`, so file statistics allow data skipping on time-range scans.
FORWARDING_JOURNAL = state(
    "forwarding_journal",
    "batch string, is_log boolean, seq bigint, at bigint, value string",
)
FORWARDING_AUDIT = state(
    "forwarding_audit", "seq bigint, feed_seq bigint, lag_ms bigint", "seq", lookup=()
)


def log_filter_stream(
    spark: SparkSession,
    data_dir: Location,
    out_dir: Location | None = None,
    *,
    marker: str = RATING_MARKER,
    target: FolderTopic | KafkaTopic | None = None,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Forward rating payloads from the application log, keyed by user, without validating them.

    By default, write the payloads to a directory in the output store and return them. Other jobs can consume that
    directory as their rating topic. If a `target` topic is given, write to it instead and return the job's counters.
    """
    job = StreamJob("log_filter_stream", spark, data_dir, out_dir, stream)
    messages = _build_message_stream(job, marker)
    if target is None:
        return job.to_files(messages, "forwarded_ratings").select(
            "seq", "msg_key", "value"
        )
    job.run(target.writer(messages))
    return read_counters(job.out, job.name)


def ship_log_files(
    spark: SparkSession,
    data_dir: Location,
    out_dir: Location | None = None,
    *,
    marker: str = RATING_MARKER,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Ship the rotated log files in `data_dir` to a log topic and forward their payloads to a rating topic.

    Every line is retained, with offsets ordered by the date in the file name and then by position in the file.
    Returns the log topic's lines joined with their forwarded payloads, if any.
    """
    log_sources = {APP_LOG.name: LogFiles(open_store(spark, data_dir).root)}
    job = StreamJob(
        "ship_log_files",
        spark,
        data_dir,
        out_dir,
        replace(stream, topics=log_sources | dict(stream.topics)),
    )
    payloads = job.to_files(
        _build_message_stream(job, marker), "forwarded_ratings"
    ).selectExpr("seq", "value AS payload")
    lines = (
        job.shipped(APP_LOG).stored(spark, SHIPPED_SCHEMA).join(payloads, "seq", "left")
    )
    return lines.selectExpr("day", "line_no", "seq AS offset", "value", "payload")


def _build_message_stream(job: StreamJob, marker: str) -> DataFrame:
    payloads = observe_counts(
        extract_log_payloads(job.records(APP_LOG), marker),
        forwarded="value != ''",
        empty="value = ''",
    )
    return payloads.where("value != ''").withColumn(
        "msg_key", substring_index("value", "|", 1)
    )


def stamp_ingest_time(
    spark: SparkSession,
    data_dir: Location,
    out_dir: Location | None = None,
    *,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Store each log record with its micro-batch timestamp, for producers with unreliable clocks."""
    job = StreamJob("stamp_ingest_time", spark, data_dir, out_dir, stream)
    timestamped = job.records(APP_LOG).selectExpr(
        "seq", "value", "current_timestamp() AS ingest_ts"
    )
    return job.to_files(timestamped, "stamped_log")


def parse_rating_events(
    spark: SparkSession,
    data_dir: Location,
    out_dir: Location | None = None,
    *,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Store the rating stream as typed events. Malformed records are counted and skipped without failing the job."""
    job = StreamJob("parse_rating_events", spark, data_dir, out_dir, stream)
    return job.to_files(
        get_valid_events(job.records(RATING_FEED)).drop("arrived_at"), "parsed_events"
    )


def stream_log_health(
    spark: SparkSession,
    data_dir: Location,
    out_dir: Location | None = None,
    *,
    marker: str = RATING_MARKER,
    late_after: int = HOUR,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Count log lines and empty, malformed, valid and late rating payloads by hour of arrival.

    The state holds only one row per hour, so no watermark is needed and late records are never dropped.
    """
    job = StreamJob("stream_log_health", spark, data_dir, out_dir, stream)
    lines = job.records(APP_LOG).withColumns(
        {"at": epoch_seconds("arrived_at"), "value": extract_payload("value", marker)}
    )
    hourly_counts = (
        parse_records(lines, EVENT_RECORD)
        .groupBy(expr(f"at - pmod(at, {HOUR}) AS hour_start"))
        .agg(
            expr("count(*) AS n_lines"),
            expr("count(value) AS n_marked"),
            expr("count_if(value = '') AS n_empty"),
            expr("count_if(value != '' AND reason IS NOT NULL) AS n_malformed"),
            expr("count_if(reason IS NULL) AS n_events"),
            expr(f"count_if(reason IS NULL AND ts < at - {late_after:d}) AS n_late"),
        )
    )
    health_table = job.out.table(LOG_HEALTH)
    job.for_each_batch(hourly_counts, health_table.upsert, mode="update")
    return health_table.read(missing_ok=True)


def stream_forwarding_audit(
    spark: SparkSession,
    data_dir: Location,
    out_dir: Location | None = None,
    *,
    marker: str = RATING_MARKER,
    max_lag_seconds: int = 600,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Match each logged payload to its first occurrence in the rating stream to detect forwarding loss and lag.

    A payload without a match is emitted immediately and updated when its match arrives, so either stream may run
    ahead of the other.
    """
    job = StreamJob("stream_forwarding_audit", spark, data_dir, out_dir, stream)
    logged = extract_log_payloads(job.records(APP_LOG), marker).withColumn(
        "is_log", lit(True)
    )
    combined = logged.unionByName(
        job.records(RATING_FEED).withColumn("is_log", lit(False))
    )
    records = combined.where("value != ''").withColumn("at", epoch_micros("arrived_at"))
    job.for_each_batch(
        records, partial(_audit_batch, job.out, max_lag_seconds * MICROS_PER_SECOND)
    )
    return job.out.table(FORWARDING_AUDIT).read(missing_ok=True)


def _audit_batch(out: Store, max_lag: int, batch: DataFrame, label: str) -> None:
    """Recompute matches only for the time ranges affected by this batch. The scan skips the rest of the journal."""
    journal = out.table(FORWARDING_JOURNAL)
    journal.append(
        batch.withColumn("batch", lit(label)).sortWithinPartitions("at"), label
    )
    time_ranges = batch.groupBy("is_log").agg(F.min("at"), F.max("at")).collect()

    def build_time_filter(lookahead: int) -> str:
        return " OR ".join(
            [
                "false",
                *(
                    f"at BETWEEN {start - max_lag} AND {end + lookahead}"
                    for _, start, end in time_ranges
                ),
            ]
        )

    records = journal.read().withColumn("is_new", col("batch") == label)
    logged = records.where("is_log").where(build_time_filter(0))
    forwarded = records.where("NOT is_log").where(build_time_filter(max_lag))
    out.table(FORWARDING_AUDIT).upsert(
        match_first_forwarded(logged, forwarded, max_lag), label
    )
